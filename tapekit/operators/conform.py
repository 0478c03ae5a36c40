"""Schema conformance: bring drifting trade deliveries to one layout.

Columns are matched by name case-insensitively.  Absent target columns
become typed nulls and extra columns are dropped.  *Lenient* columns
(``SIZE``, ``PRICE``, ``TR_SEQNUM``, ``TR_ID``) turn unreadable text into
null and keep the row; *strict* columns (``DATE``, ``TIME_M``) given as text
must parse, and a row that fails is rejected with the failing column names.
Everything is column expressions, so conformance is one projection that
runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapekit.functions.clock import strict_date, strict_time_micros
from tapekit.schemas import TRADE_SCHEMA

LENIENT = ("SIZE", "PRICE", "TR_SEQNUM", "TR_ID")
FAILED = "FAILED"

# Accepted spellings of lenient numbers (surrounding white space allowed).
INTEGER_TEXT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name, keeping order, types and metadata."""
    return df.toDF(*[c.upper() for c in df.columns])


def add_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add the target columns ``df`` lacks (matched case-insensitively) as typed nulls."""
    have = {c.upper() for c in df.columns}
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name.upper() not in have}
    return df.withColumns(missing) if missing else df


def lenient_number(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Text to a number when it spells one (ASCII digits, integers without
    fraction or exponent, finite decimals), else null; numbers are cast."""
    if not isinstance(source, T.StringType):
        return c.cast(target)
    if isinstance(target, T.DoubleType):
        v = F.when(c.rlike(DECIMAL_TEXT_PATTERN), F.trim(c).try_cast("double"))
        return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
    return F.when(c.rlike(INTEGER_TEXT_PATTERN), F.trim(c).try_cast(target))


def _strict(name: str, c: Column, source: T.DataType, target: T.DataType) -> Column:
    if isinstance(source, T.StringType) and isinstance(target, T.DateType):
        return strict_date(c)
    if isinstance(source, T.StringType) and name.upper() == "TIME_M":
        return strict_time_micros(c)
    return c.cast(target)


def _failed_column(df: DataFrame, schema: T.StructType, lenient: set[str]) -> Column:
    """Comma-joined names of the strict columns whose non-null text did not parse."""
    by_upper = {f.name.upper(): f for f in df.schema.fields}
    failures = []
    for f in schema.fields:
        src = by_upper.get(f.name.upper())
        if src is None or f.name.upper() in lenient or src.dataType == f.dataType:
            continue
        if isinstance(src.dataType, T.StringType) and not isinstance(f.dataType, T.StringType):
            c = F.col(src.name)
            parsed = _strict(f.name, c, src.dataType, f.dataType)
            failures.append(F.when(c.isNotNull() & parsed.isNull(), F.lit(f.name.upper())))
    if not failures:
        return F.lit(None).cast("string")
    return F.nullif(F.concat_ws(",", *failures), F.lit(""))


def conform_with_rejects(df: DataFrame, schema: T.StructType = TRADE_SCHEMA,
                         lenient: Iterable[str] = LENIENT) -> DataFrame:
    """The target layout plus ``FAILED``: the strict columns (upper-cased,
    comma-joined, in target order) whose non-null input did not parse,
    null for a clean row."""
    lenient = {c.upper() for c in lenient}
    by_upper = {f.name.upper(): f for f in df.schema.fields}
    out = []
    for f in schema.fields:
        src = by_upper.get(f.name.upper())
        if src is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name.upper() in lenient:
            out.append(lenient_number(F.col(src.name), src.dataType, f.dataType).alias(f.name))
        elif src.dataType == f.dataType:
            out.append(F.col(src.name).alias(f.name))
        else:
            out.append(_strict(f.name, F.col(src.name), src.dataType, f.dataType).alias(f.name))
    return df.select(*out, _failed_column(df, schema, lenient).alias(FAILED))


def conform_schema(df: DataFrame, schema: T.StructType = TRADE_SCHEMA,
                   lenient: Iterable[str] = LENIENT) -> DataFrame:
    """Rows that pass the strict checks, in the target layout."""
    return conform_with_rejects(df, schema, lenient).where(F.col(FAILED).isNull()).drop(FAILED)


def rejected_rows(df: DataFrame, schema: T.StructType = TRADE_SCHEMA,
                  lenient: Iterable[str] = LENIENT) -> DataFrame:
    """Input rows, as delivered, that fail a strict check, with ``FAILED``
    naming the failing columns."""
    failed = _failed_column(df, schema, {c.upper() for c in lenient})
    return df.withColumn(FAILED, failed).where(F.col(FAILED).isNotNull())


def reconcile_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``ROWS_IN``, ``ROWS_OUT`` and ``DIFF = ROWS_OUT - ROWS_IN``.
    Counting reads no columns."""
    n_in = before.agg(F.count(F.lit(1)).alias("ROWS_IN"))
    n_out = after.agg(F.count(F.lit(1)).alias("ROWS_OUT"))
    return n_in.crossJoin(n_out).withColumn("DIFF", F.col("ROWS_OUT") - F.col("ROWS_IN"))


def conform_trade_folder(spark, folder: str, schema: T.StructType = TRADE_SCHEMA,
                         lenient: Iterable[str] = LENIENT) -> DataFrame:
    """Every readable file of a folder of drifting deliveries in the target
    layout, with ``FILE`` and ``FAILED``.

    Files are grouped by their stored layout (from the footers, read on the
    executors); each group is scanned with its own layout, time units taken
    from the footer, conformed, and the groups are unioned.  Unreadable files
    are left out; :func:`tapekit.sources.footers.unreadable_files` lists them.
    """
    from tapekit.operators.selection import union_results
    from tapekit.sources import footers
    from tapekit.sources.tables import scan_layout

    files = [(p.rsplit("/", 1)[-1], p) for p in footers.list_files(spark, folder)]
    layout = F.sort_array(F.collect_list(F.struct("COLUMN", "DTYPE", "STORED"))).alias("LAYOUT")
    stored = footers.file_schemas(spark, files).where(F.col("ERROR").isNull()).groupBy("PATH").agg(layout) if files else None
    # One row per file: file metadata, not data.
    groups: dict[tuple, list[str]] = {}
    for row in stored.collect() if files else ():
        groups.setdefault(tuple(map(tuple, row.LAYOUT)), []).append(row.PATH)
    parts = [conform_with_rejects(scan_layout(spark, sorted(paths), layout), schema, lenient)
             .withColumn("FILE", F.col("_metadata.file_name"))
             for layout, paths in sorted(groups.items())]
    if not parts:
        raise ValueError(f"no readable Parquet file in {folder}")
    return union_results(*parts)
