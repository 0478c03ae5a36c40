"""Conformance and file jobs: canonical trades, rejects, reconciliation,
renames, bounded rewrites, day reloads, sorted quote files and footer audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.symbols import normalize_symbols
from tapekit.operators.conform import FAILED, conform_with_rejects, rejected_rows, uppercase_columns
from tapekit.operators.selection import union_results
from tapekit.schemas import (QUOTE_COLUMNS, ROWS_PER_FILE, TRADE_COLUMNS, TRADE_SCHEMA,
                             WIDE_TRADE_SCHEMA)
from tapekit.session import output_path, scratch_path, table_path
from tapekit.sources import footers
from tapekit.sources.sinks import read_back, rechunk_parquet, sink_parquet
from tapekit.sources.tables import quotes, read_table, scan_with_schema, trades

TRADE_SOURCES = ("trade_ticks", "trade_ticks_wide", "trade_strings")

_TRADES = ", ".join(TRADE_COLUMNS)
_STRICT_DATE = "(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)"
_STRICT_TIME = r"regexp_full_match(time_m, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?')"
_INT = r"CASE WHEN regexp_full_match({c}, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim({c}) AS BIGINT) END"
_DEC = (r"CASE WHEN regexp_full_match({c}, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') "
        r"AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END")

CONFORM_TRADES_SQL = f"""
SELECT {_TRADES} FROM trade_ticks
UNION ALL
SELECT date, time_m, ex, sym_root, sym_suffix, tr_scond, size::BIGINT, price, tr_stop_ind, tr_corr,
       tr_seqnum, {_INT.format(c="tr_id")}, tr_source, tr_rf FROM trade_ticks_wide
UNION ALL
SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE),
       CAST(substr(time_m, 1, 2) AS BIGINT) * 3600000000 + CAST(substr(time_m, 4, 2) AS BIGINT) * 60000000
         + CAST(substr(time_m, 7, 2) AS BIGINT) * 1000000
         + CAST(rpad(coalesce(nullif(substr(time_m, 10, 6), ''), '0'), 6, '0') AS BIGINT),
       ex, sym_root, sym_suffix, tr_scond, {_INT.format(c="size")}, {_DEC.format(c="price")},
       tr_stop_ind, tr_corr, {_INT.format(c="tr_seqnum")}, {_INT.format(c="tr_id")}, tr_source, tr_rf
FROM trade_strings
WHERE (date IS NULL OR {_STRICT_DATE}) AND (time_m IS NULL OR {_STRICT_TIME})"""

REJECTED_TRADE_ROWS_SQL = f"""
SELECT date AS ROW_DATE, time_m AS ROW_TIME, tr_seqnum AS TR_SEQNUM_TEXT,
       concat_ws(',', CASE WHEN date IS NOT NULL AND NOT {_STRICT_DATE} THEN 'DATE' END,
                      CASE WHEN time_m IS NOT NULL AND NOT {_STRICT_TIME} THEN 'TIME_M' END) AS FAILED
FROM trade_strings
WHERE (date IS NOT NULL AND NOT {_STRICT_DATE}) OR (time_m IS NOT NULL AND NOT {_STRICT_TIME})"""

RECONCILE_ROW_COUNTS_SQL = f"""
WITH ok AS (SELECT count(*) AS n FROM trade_strings
            WHERE (date IS NULL OR {_STRICT_DATE}) AND (time_m IS NULL OR {_STRICT_TIME}))
SELECT 'trade_ticks' AS SOURCE, count(*)::BIGINT AS ROWS_IN, count(*)::BIGINT AS ROWS_OUT, 0::BIGINT AS DIFF FROM trade_ticks
UNION ALL SELECT 'trade_ticks_wide', count(*), count(*), 0 FROM trade_ticks_wide
UNION ALL SELECT 'trade_strings', count(*), (SELECT n FROM ok), (SELECT n FROM ok) - count(*) FROM trade_strings"""

UPPERCASE_TRADE_COLUMNS_SQL = ("SELECT " + ", ".join(f'{f.name} AS {f.name.upper()}' for f in WIDE_TRADE_SCHEMA.fields)
                               + " FROM trade_ticks_wide")
RECHUNK_TRADES_SQL = f"SELECT {_TRADES} FROM trade_ticks"
RELOAD_TRADE_DAYS_SQL = RECHUNK_TRADES_SQL
SORTED_TICK_FILES_SQL = f"""
SELECT {", ".join(c for c in QUOTE_COLUMNS if c not in ("SYM_ROOT", "SYM_SUFFIX"))},
       upper(SYM_ROOT) AS SYM_ROOT, coalesce(SYM_SUFFIX, '') AS SYM_SUFFIX FROM quote_ticks"""


def _sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in TRADE_SOURCES}


def _checked_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three deliveries in the canonical layout with ``SOURCE`` and ``FAILED``."""
    parts = [conform_with_rejects(df).withColumn("SOURCE", F.lit(name))
             for name, df in _sources(spark, data_dir).items()]
    return union_results(*parts)


def conform_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three trade deliveries with drifting layouts to one canonical table.

    Writes the canonical table (zstd Parquet, partitioned by ``DATE``), a
    quarantine of rows failing a strict check with the failing columns, and
    a per-source report of rows in, out and rejected; returns the canonical
    table re-read with the target schema.
    """
    out = output_path(spark, "conform_trades")
    checked = _checked_sources(spark, data_dir)
    staged_path = scratch_path(spark, "conform")
    checked.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    good = staged.where(F.col(FAILED).isNull()).select(*TRADE_COLUMNS)
    sink_parquet(good, f"{out}/trades", partition_by=["DATE"], cluster_by=["SYM_ROOT", "TIME_M"])
    sink_parquet(staged.where(F.col(FAILED).isNotNull()), f"{out}/quarantine")
    report = staged.groupBy("SOURCE").agg(
        F.count(F.lit(1)).alias("ROWS_IN"),
        F.count_if(F.col(FAILED).isNull()).alias("ROWS_OUT"),
        F.count_if(F.col(FAILED).isNotNull()).alias("ROWS_REJECTED"))
    sink_parquet(report, f"{out}/report")
    return scan_with_schema(spark, f"{out}/trades", TRADE_SCHEMA).select(*TRADE_COLUMNS)


def rejected_trade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-delivered trade rows failing the strict date or time rule, and why."""
    rej = rejected_rows(read_table(spark, data_dir, "trade_strings"))
    return rej.select(F.col("date").alias("ROW_DATE"), F.col("time_m").alias("ROW_TIME"),
                      F.col("tr_seqnum").alias("TR_SEQNUM_TEXT"), FAILED)


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in against rows out of the canonical conversion, per source."""
    checked = _checked_sources(spark, data_dir)
    return (checked.groupBy("SOURCE")
            .agg(F.count(F.lit(1)).alias("ROWS_IN"), F.count_if(F.col(FAILED).isNull()).alias("ROWS_OUT"))
            .withColumn("DIFF", F.col("ROWS_OUT") - F.col("ROWS_IN")))


def uppercase_trade_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide-layout trades with upper-case column names, written as zstd Parquet."""
    renamed = uppercase_columns(read_table(spark, data_dir, "trade_ticks_wide"))
    path = output_path(spark, "uppercase_trade_columns")
    sink_parquet(renamed, path)
    return read_back(renamed, path)


def rechunk_trades(spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the trades into files of at most ``rows_per_file`` rows and
    check that rows written equal rows read."""
    src = trades(spark, data_dir).select(*TRADE_COLUMNS)
    path = output_path(spark, "rechunk_trades")
    rechunk_parquet(src, path, rows_per_file)
    written = read_back(src, path)
    n_in, n_out = src.count(), written.count()
    if n_in != n_out:
        raise RuntimeError(f"rechunk wrote {n_out} rows for {n_in} read")
    return written


def load_trade_days(df: DataFrame, target: str) -> None:
    """Load trades into a ``DATE``-partitioned table, replacing only the days
    present in ``df``.  Spark stages the new files and swaps whole day
    folders at commit, so rerunning a load after a stop leaves each day once."""
    sink_parquet(df.select(*TRADE_COLUMNS), target, partition_by=["DATE"], dynamic_partitions=True, cluster_by=["SYM_ROOT", "TIME_M"])


def reload_trade_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trade days into an empty day-partitioned table twice in a
    row (the second load a rerun) and return the table's rows."""
    target = scratch_path(spark, "trade_days")
    src = trades(spark, data_dir)
    load_trade_days(src, target)
    load_trade_days(src, target)
    return scan_with_schema(spark, target, TRADE_SCHEMA).select(*TRADE_COLUMNS)


SORT_KEYS = ("DATE", "SYM_ROOT", "SYM_SUFFIX", "TIME_M", "QU_SEQNUM")


def sorted_tick_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with normalised symbols, written as zstd Parquet partitioned by
    ``DATE`` and sorted by symbol and time inside each file, so per-file
    statistics let later scans skip files."""
    q = normalize_symbols(quotes(spark, data_dir).select(*QUOTE_COLUMNS))
    order = [F.col(c).asc_nulls_first() for c in SORT_KEYS]
    path = output_path(spark, "sorted_tick_files")
    # Range partitions sized by adaptive execution; a hot symbol's day is
    # split on time, and every file covers a narrow symbol and time range.
    sink_parquet(q, path, partition_by=["DATE"], cluster_by=list(SORT_KEYS[1:]))
    return read_back(q, path).orderBy(*order)


def trade_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored schema of the three trade tables, each named as one file, even if it is a folder of many."""
    files = [(name, path) for name in TRADE_SOURCES for path in footers.list_files(spark, table_path(data_dir, name))]
    return footers.file_schemas(spark, files).select("FILE", "COLUMN", "DTYPE", "ERROR").distinct()


def footer_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """File, column and stored type of the three trade files, from their footers."""
    return trade_file_schemas(spark, data_dir)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose stored type differs between the trade files."""
    return footers.schema_drift(trade_file_schemas(spark, data_dir))


def type_offenders(spark: SparkSession, data_dir: str, column: str = "SIZE",
                   expected: str = "bigint") -> DataFrame:
    """Trade files by stored type of ``column``, flagging unexpected types."""
    return footers.type_offenders(trade_file_schemas(spark, data_dir), column, expected)


def unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a trade folder whose footer cannot be read, with the error."""
    files = [(p.rsplit("/", 1)[-1], p) for p in footers.list_files(spark, folder)]
    return footers.unreadable_files(footers.file_schemas(spark, files))

_DTYPE = """CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint'
            WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date'
            ELSE lower(column_type) END"""
FOOTER_SCHEMA_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS FILE, upper(column_name) AS \"COLUMN\", {_DTYPE} AS DTYPE, NULL::VARCHAR AS ERROR "
    f"FROM (DESCRIBE SELECT * FROM {t})" for t in TRADE_SOURCES)
SCHEMA_DRIFT_SQL = f"""
WITH a AS ({FOOTER_SCHEMA_AUDIT_SQL}),
t AS (SELECT "COLUMN", DTYPE, count(DISTINCT FILE)::BIGINT AS N_FILES, min(FILE) AS FIRST_FILE
      FROM a GROUP BY "COLUMN", DTYPE)
SELECT * FROM t WHERE "COLUMN" IN (SELECT "COLUMN" FROM t GROUP BY "COLUMN" HAVING count(*) > 1)"""
TYPE_OFFENDERS_SQL = f"""
WITH a AS ({FOOTER_SCHEMA_AUDIT_SQL})
SELECT FILE, DTYPE, DTYPE <> 'bigint' AS OFFENDING FROM a WHERE "COLUMN" = 'SIZE'"""
