"""Running streams to completion and keeping exactly-once keyed results.

Streams here read Parquet files as they land in a folder.  Results are kept
in a *keyed batch table*: every micro-batch writes the rows it updated to
its own ``batch_id=N`` folder, replacing that folder when Spark replays the
batch after a failure, and a reader keeps, per key, the row of the latest
batch.  Together with the query checkpoint this gives exactly-once results
with plain Parquet and no table format.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
ROWS_PER_FEED_FILE = 100_000


def write_files(df: DataFrame, folder: str, n_files: int, order_by: Sequence[str] = (),
                rows_per_file: int = ROWS_PER_FEED_FILE) -> int:
    """Append ``df`` to ``folder`` as about ``n_files`` Parquet files, as a
    feed would deliver them (rows kept in ``order_by`` order across files).

    A file is sorted and written by one task, so where files would exceed
    about ``rows_per_file`` rows there is a multiple of ``n_files`` instead.
    That multiple is returned: a stream taking as many files per batch has
    ``n_files`` batches, however much is delivered."""
    multiple = max(1, math.ceil(df.count() / (n_files * rows_per_file)))
    n_files *= multiple
    out = df.repartitionByRange(n_files, *order_by) if order_by else df.repartition(n_files)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("append").parquet(folder)
    return multiple


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def run_until_drained(stream: DataFrame, *, checkpoint: str, foreach_batch,
                      output_mode: str = "update", name: str | None = None) -> None:
    """Process everything available now, then stop.  Restarting with the same
    ``checkpoint`` resumes after the last committed batch."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(foreach_batch)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_latest(spark: SparkSession, path: str, keys: Sequence[str],
                schema: T.StructType | None = None) -> DataFrame:
    """Per key, the rows of the latest batch that wrote the key."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    rows = reader.parquet(path)
    latest = Window.partitionBy(*[F.col(k) for k in keys])
    return (rows.withColumn("__last", F.max(BATCH).over(latest))
            .where(F.col(BATCH) == F.col("__last"))
            .drop("__last", BATCH))
