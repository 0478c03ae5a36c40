"""Jobs that make raw trade reports fit for research."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.operators.cleaning import REASONS, judge_trades
from tapekit.operators.conform import FAILED, conform_trade_folder
from tapekit.schemas import TRADE_COLUMNS
from tapekit.session import output_path, stage
from tapekit.sources.sinks import read_back, sink_parquet
from tapekit.sources.tables import trades

CLEAN_TRADES_CTE_SQL = """
clean AS (SELECT DISTINCT * FROM trade_ticks WHERE TR_CORR = '00' AND PRICE > 0 AND NOT isnan(PRICE) AND SIZE > 0)"""
CLEAN_TRADES_SQL = "WITH" + CLEAN_TRADES_CTE_SQL + f"\nSELECT {', '.join(TRADE_COLUMNS)} FROM clean"


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades without repeats, corrected or cancelled reports and unusable rows.

    Writes the kept rows partitioned by ``DATE`` under ``trades``, the removed
    ones with their reason under ``removed``, and under ``report`` the rows read,
    kept and removed by reason for each day. Returns the kept rows as written.
    """
    out = output_path(spark, "clean_trades")
    judged = stage(judge_trades(trades(spark, data_dir)), "judged-trades")
    kept = judged.where("REMOVED IS NULL").select(*TRADE_COLUMNS)
    sink_parquet(kept, f"{out}/trades", partition_by=["DATE"], cluster_by=["SYM_ROOT", "TIME_M"])
    sink_parquet(judged.where("REMOVED IS NOT NULL"), f"{out}/removed")
    sink_parquet(removal_report(judged), f"{out}/report")
    return read_back(kept, f"{out}/trades")


def removal_report(judged: DataFrame) -> DataFrame:
    """Per day: rows in, rows kept and rows removed for each reason."""
    return judged.groupBy("DATE").agg(F.count("*").alias("ROWS_IN"), F.count_if(F.col("REMOVED").isNull()).alias("KEPT"),
                                      *(F.count_if(F.col("REMOVED").eqNullSafe(reason)).alias(reason) for reason in REASONS))


def load_raw_trades(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load a folder of raw trade files into one canonical table at ``target``, replacing what was there.

    Each file's layout and time unit are told from its footer, on the executors;
    files of one layout are scanned together. Rows whose date or time can't be read
    go to ``<target>-rejected`` with the failing columns. The load fails if rows
    read and rows written differ. Returns the table as written.
    """
    checked = conform_trade_folder(spark, folder)
    good = checked.where(F.col(FAILED).isNull()).select(*TRADE_COLUMNS)
    sink_parquet(good, target)
    sink_parquet(checked.where(F.col(FAILED).isNotNull()), f"{target}-rejected")
    written = read_back(good, target)
    rows = checked.count(), written.count() + spark.read.schema(checked.schema).parquet(f"{target}-rejected").count()
    if rows[0] != rows[1]:
        raise RuntimeError(f"read {rows[0]} raw trades but wrote {rows[1]}")
    return written
