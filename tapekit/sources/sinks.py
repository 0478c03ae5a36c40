"""Writers: compressed Parquet tables, bounded files, CSV reports.

Every writer replaces its target (``overwrite``), so a rerun after a stop
never leaves the rows of an earlier attempt behind.  Writing over a path the
job is reading from is refused, since Spark's overwrite is not atomic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark trims text in CSV files unless told otherwise.
_EXACT_CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _refuse_input_path(df: DataFrame, path: str) -> None:
    target = path.rstrip("/")
    for f in df.inputFiles():
        src = f.replace("file://", "").replace("file:", "")
        if src == target or src.startswith(target + "/"):
            raise ValueError(f"refusing to overwrite {path}: the job reads from it")


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                 dictionary: bool = True, rows_per_file: int | None = None,
                 dynamic_partitions: bool = False, cluster_by: Sequence[str] = ()) -> None:
    """Replace ``path`` with zstd Parquet carrying column statistics.

    ``dynamic_partitions`` replaces only the partitions present in ``df``.
    ``cluster_by`` range-partitions the rows by ``partition_by`` then
    ``cluster_by`` and sorts each task's rows so: a task holds a contiguous
    slice of one or a few partition values, so each partition folder gets a
    few large files (instead of one file per task per value) with tight
    per-file statistics on the cluster keys.  Adaptive execution sizes the
    range partitions.
    """
    _refuse_input_path(df, path)
    if cluster_by:
        keys = [*partition_by, *cluster_by]
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    w = (df.write.mode("overwrite").option("compression", "zstd")
         .option("parquet.enable.dictionary", str(dictionary).lower()))
    if rows_per_file:
        w = w.option("maxRecordsPerFile", int(rows_per_file))
    if dynamic_partitions:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def rechunk_parquet(df: DataFrame, path: str, rows_per_file: int = 25_000) -> None:
    """Rewrite ``df`` into Parquet files of at most ``rows_per_file`` rows."""
    sink_parquet(df, path, rows_per_file=rows_per_file)


def sink_csv(df: DataFrame, path: str, order_by: Sequence = ()) -> None:
    """Write a bounded report as one CSV file with a header, in ``order_by`` order."""
    _refuse_input_path(df, path)
    out = df.orderBy(*order_by) if order_by else df
    out.coalesce(1).write.mode("overwrite").options(**_EXACT_CSV).csv(path)


def sink_csv_per_key(df: DataFrame, path: str, key: str) -> None:
    """One CSV file with a header per value of ``key``, in folders ``OF_<key>=value``.

    ``key`` stays a column of the files, so a file that is moved or stacked
    with others still says what it is about."""
    _refuse_input_path(df, path)
    folder = f"OF_{key}"
    df.withColumn(folder, F.col(key)).repartition(key).write.mode("overwrite").partitionBy(folder).options(**_EXACT_CSV).csv(path)


def read_csv_per_key(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stack the files of :func:`sink_csv_per_key` by their contents alone; folder names add no column.

    Spaces, tabs and line breaks in text come back as written, and an empty text is not null."""
    empty = "\0"  # Spark reads both "" and nothing as null unless quoted blanks get a value of their own
    rows = spark.read.schema(schema).options(**_EXACT_CSV, recursiveFileLookup=True, multiLine=True, enforceSchema=False, emptyValue=empty).csv(path)
    return rows.na.replace(empty, "")


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read a Parquet table written from ``df`` with ``df``'s own schema and
    column order (partition columns included)."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
