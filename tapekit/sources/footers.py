"""Parquet footer audit: the stored schema of every file, read on executors.

The list of files is a folder listing (file metadata, not data).  Footers
are read by ``mapInArrow`` tasks with PyArrow, one file at a time, so a
folder of many files is audited in parallel and an unreadable file becomes
a row with its error instead of a failed job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOOTER_SCHEMA = "FILE string, PATH string, COLUMN string, DTYPE string, STORED string, ERROR string"


def _footer_reader():
    """The per-partition footer reader.

    Built as a closure so that executors receive it by value and need no
    copy of this package on their Python path.
    """

    def spark_type_name(t):
        import pyarrow as pa

        if pa.types.is_int64(t) or pa.types.is_uint32(t) or pa.types.is_time(t):
            return "bigint"
        if pa.types.is_int32(t) or pa.types.is_uint16(t):
            return "int"
        if pa.types.is_int16(t) or pa.types.is_uint8(t):
            return "smallint"
        if pa.types.is_int8(t):
            return "tinyint"
        if pa.types.is_float64(t):
            return "double"
        if pa.types.is_float32(t):
            return "float"
        if pa.types.is_string(t) or pa.types.is_large_string(t):
            return "string"
        if pa.types.is_binary(t) or pa.types.is_large_binary(t):
            return "binary"
        if pa.types.is_boolean(t):
            return "boolean"
        if pa.types.is_date(t):
            return "date"
        if pa.types.is_timestamp(t):
            return "timestamp" if t.tz else "timestamp_ntz"
        if pa.types.is_decimal(t):
            return f"decimal({t.precision},{t.scale})"
        return str(t)

    def read_footers(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        out_schema = pa.schema([(k, pa.string())
                                for k in ("FILE", "PATH", "COLUMN", "DTYPE", "STORED", "ERROR")])
        for batch in batches:
            rows = {k: [] for k in out_schema.names}
            for name, path in zip(batch.column("FILE").to_pylist(), batch.column("PATH").to_pylist()):
                try:
                    if "://" in path and not path.startswith("file:"):
                        fs, inner = pafs.FileSystem.from_uri(path)
                    else:
                        fs, inner = None, path.replace("file://", "", 1).replace("file:", "", 1)
                    schema = pq.read_schema(inner, filesystem=fs)
                    for field in schema:
                        for k, v in zip(out_schema.names, (name, path, field.name.upper(),
                                                           spark_type_name(field.type),
                                                           str(field.type), None)):
                            rows[k].append(v)
                except Exception as exc:  # an unreadable file is reported, not raised
                    for k, v in zip(out_schema.names, (name, path, None, None, None,
                                                       f"{type(exc).__name__}: {exc}")):
                        rows[k].append(v)
            yield pa.RecordBatch.from_pydict(rows, schema=out_schema)

    return read_footers


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files of a folder (names starting with ``_`` or ``.`` skipped),
    zero-byte files included."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    it = fs.listFiles(path, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return sorted(out)


def file_schemas(spark: SparkSession, files: Sequence[tuple[str, str]]) -> DataFrame:
    """``(FILE, PATH, COLUMN, DTYPE, STORED, ERROR)`` for every ``(name, path)``:
    one row per stored column with the Spark type it reads as and the stored
    Arrow type (which keeps time units), or one row with the error for a file
    whose footer cannot be read."""
    paths = spark.createDataFrame(list(files), "FILE string, PATH string")
    n = max(1, min(len(files), spark.sparkContext.defaultParallelism))
    return paths.repartition(n).mapInArrow(_footer_reader(), FOOTER_SCHEMA)


def schema_drift(schemas: DataFrame) -> DataFrame:
    """Columns stored with more than one type: files per type and the first file."""
    per_type = (schemas.where(F.col("COLUMN").isNotNull())
                .groupBy("COLUMN", "DTYPE")
                .agg(F.count_distinct("FILE").alias("N_FILES"), F.min("FILE").alias("FIRST_FILE")))
    multi = per_type.groupBy("COLUMN").agg(F.count(F.lit(1)).alias("__types")).where(F.col("__types") > 1)
    return per_type.join(multi.select("COLUMN"), "COLUMN", "left_semi").select(
        "COLUMN", "DTYPE", "N_FILES", "FIRST_FILE")


def type_offenders(schemas: DataFrame, column: str = "SIZE", expected: str = "bigint") -> DataFrame:
    """Files storing ``column``, with its type and whether it differs from ``expected``."""
    return (schemas.where(F.col("COLUMN") == F.lit(column.upper()))
            .select("FILE", "DTYPE", (F.col("DTYPE") != F.lit(expected)).alias("OFFENDING")))


def unreadable_files(schemas: DataFrame) -> DataFrame:
    """Files whose footer could not be read, with the error."""
    return schemas.where(F.col("ERROR").isNotNull()).select("FILE", "PATH", "ERROR")
