"""Reading the tick tables and other Parquet or CSV inputs.

Raw tick files may store the time of day as a Parquet ``TIME`` column,
which Spark does not infer; :func:`scan_with_schema` reads it as a declared
``long`` and converts nanoseconds to microseconds at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapekit.session import table_path


def scan_parquet(spark: SparkSession, path: str | Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Lazy scan of a Parquet file, folder or glob, optionally of some columns."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def scan_with_schema(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                     time_unit: str = "us", time_columns: Sequence[str] = ("TIME_M",)) -> DataFrame:
    """Scan against a declared schema; absent columns come back null.

    ``time_unit`` is the unit the files store times of day in (``"us"`` or
    ``"ns"``); the result is always microseconds.
    """
    if time_unit not in ("us", "ns"):
        raise ValueError(f"unknown time unit {time_unit!r}")
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.schema(schema).parquet(*paths)
    if time_unit == "ns":
        df = df.withColumns({c: F.floor(F.col(c) / F.lit(1000)).cast("long")
                             for c in time_columns if c in df.columns})
    return df


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV report with a header against a declared schema."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ticks in the canonical 14-column layout."""
    return read_table(spark, data_dir, "trade_ticks")


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote ticks."""
    return read_table(spark, data_dir, "quote_ticks")


def scan_stored_layout(spark: SparkSession, path: str | Sequence[str],
                       time_unit: str | None = None) -> DataFrame:
    """Scan files sharing one stored layout with that layout, reading Parquet
    ``TIME`` columns as ``long`` microseconds.  Names come back in upper case.

    The layout and the time unit come from the footer of the first file (read
    on an executor; metadata only) unless ``time_unit`` is given.
    """
    from tapekit.sources.footers import file_schemas

    paths = [path] if isinstance(path, str) else list(path)
    stored = file_schemas(spark, [(paths[0], paths[0])]).collect()
    if stored and stored[0].ERROR:
        raise ValueError(f"no layout in {paths[0]}: {stored[0].ERROR}")
    unit = time_unit and f"time{64 if time_unit in ('us', 'ns') else 32}[{time_unit}]"
    times = ("time32[", "time64[")
    return scan_layout(spark, paths, [(c.COLUMN, c.DTYPE, unit if unit and c.STORED.startswith(times) else c.STORED) for c in stored])


def scan_layout(spark: SparkSession, paths: Sequence[str], layout: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Scan files that share a layout: column name, Spark type and stored type, as the footer audit gives them.

    Times of day come back as ``long`` microseconds, further digits cut off.
    The files are opened by Spark alone, so they may lie on any storage it reads.
    """
    schema = T.StructType.fromDDL(", ".join(f"`{name}` {dtype}" for name, dtype, _ in layout))
    df = spark.read.schema(schema).parquet(*paths)
    scale = {"time32[s]": lambda c: c * 1_000_000, "time32[ms]": lambda c: c * 1000, "time64[ns]": lambda c: F.floor(c / 1000)}
    return df.withColumns({name: scale[stored](F.col(name)).cast("long") for name, _, stored in layout if stored in scale})
