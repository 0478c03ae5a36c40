"""Schema drift between trade files, footer audits and the file jobs."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapekit.operators.conform import conform_schema, rejected_rows, uppercase_columns
from tapekit.plans.conformance import load_trade_days
from tapekit.schemas import TRADE_COLUMNS, TRADE_SCHEMA
from tapekit.sources import footers
from tapekit.sources.tables import scan_stored_layout, scan_with_schema

DAY = dt.date(2024, 3, 15)
T0 = dt.time(9, 30, 0, 123456)


def trade_table(time_type=pa.time64("us"), size_type=pa.int64(), drop=(), tr_id="7", date="2024-03-15"):
    cols = {
        "DATE": pa.array([DAY], pa.date32()) if date == "2024-03-15" else pa.array([date], pa.string()),
        "TIME_M": pa.array([T0], pa.time64("us")).cast(time_type),
        "EX": ["D"], "SYM_ROOT": ["AAA"], "SYM_SUFFIX": pa.array([None], pa.string()), "TR_SCOND": ["@ TI"],
        "SIZE": pa.array([100], size_type), "PRICE": [10.5], "TR_STOP_IND": ["N"], "TR_CORR": ["00"],
        "TR_SEQNUM": [1], "TR_ID": pa.array([int(tr_id)] if tr_id.isdigit() else [tr_id]),
        "TR_SOURCE": ["C"], "TR_RF": pa.array([None], pa.string()),
    }
    return pa.table({k: v for k, v in cols.items() if k not in drop})


@pytest.fixture(scope="module")
def drift_dir():
    folder = tempfile.mkdtemp(prefix="run-drift-", dir="/tmp")
    pq.write_table(trade_table(), f"{folder}/clean.parquet")
    pq.write_table(trade_table(pa.time64("ns")), f"{folder}/nanos.parquet")
    pq.write_table(trade_table(size_type=pa.int32()), f"{folder}/int32.parquet")
    pq.write_table(trade_table(drop=("TR_RF",)), f"{folder}/missing.parquet")
    pq.write_table(trade_table(tr_id="x"), f"{folder}/bad_number.parquet")
    pq.write_table(trade_table(date="x"), f"{folder}/bad_date.parquet")
    wide = trade_table(size_type=pa.int32())
    wide = wide.set_column(wide.schema.get_field_index("TR_ID"), "TR_ID", pa.array(["7"]))
    wide = wide.append_column("TIME_M_NANO", pa.array([5], pa.int16()))
    wide = wide.rename_columns([c.lower() for c in wide.column_names])
    pq.write_table(wide, f"{folder}/wide.parquet")
    with open(f"{folder}/corrupt.parquet", "wb") as f:
        f.write(b"made up for the test: not parquet")
    open(f"{folder}/empty.parquet", "wb").close()
    return folder


def test_time_units_give_the_same_event_time(spark, drift_dir):
    us = scan_with_schema(spark, f"{drift_dir}/clean.parquet", TRADE_SCHEMA).first().TIME_M
    ns = scan_with_schema(spark, f"{drift_dir}/nanos.parquet", TRADE_SCHEMA, time_unit="ns").first().TIME_M
    assert us == ns == ((9 * 60 + 30) * 60) * 1_000_000 + 123456
    assert scan_stored_layout(spark, f"{drift_dir}/nanos.parquet", time_unit="ns").first().TIME_M == us


def test_footer_audit_reports_types_and_unreadable_files(spark, drift_dir):
    files = [(os.path.basename(p), p) for p in footers.list_files(spark, drift_dir)]
    assert {f for f, _ in files} >= {"corrupt.parquet", "empty.parquet", "clean.parquet"}
    schemas = footers.file_schemas(spark, files).cache()
    broken = {r.FILE for r in footers.unreadable_files(schemas).collect()}
    assert broken == {"corrupt.parquet", "empty.parquet"}
    offenders = {r.FILE: r.OFFENDING for r in footers.type_offenders(schemas).collect()}
    assert offenders["int32.parquet"] and offenders["wide.parquet"] and not offenders["clean.parquet"]
    drift = {(r.COLUMN, r.DTYPE) for r in footers.schema_drift(schemas).collect()}
    assert ("SIZE", "int") in drift and ("SIZE", "bigint") in drift
    assert ("DATE", "string") in drift and ("EX", "string") not in drift


def test_conform_handles_each_fault(spark, drift_dir):
    def read(name):
        return scan_stored_layout(spark, f"{drift_dir}/{name}.parquet")

    wide = conform_schema(spark.read.schema(
        "date date, time_m long, ex string, sym_root string, sym_suffix string, tr_scond string, "
        "size int, price double, tr_stop_ind string, tr_corr string, tr_seqnum long, tr_id string, "
        "tr_source string, tr_rf string, time_m_nano short").parquet(f"{drift_dir}/wide.parquet"))
    assert wide.columns == TRADE_COLUMNS and dict(wide.dtypes)["SIZE"] == "bigint"
    assert wide.first().TR_ID == 7
    missing = conform_schema(read("missing"))
    assert missing.first().TR_RF is None and missing.columns == TRADE_COLUMNS
    bad_number = conform_schema(read("bad_number")).collect()
    assert len(bad_number) == 1 and bad_number[0].TR_ID is None
    bad_date = read("bad_date")
    assert conform_schema(bad_date).count() == 0
    assert [r.FAILED for r in rejected_rows(bad_date).collect()] == ["DATE"]


def test_lenient_and_strict_text(spark):
    # Made-up text rows covering each spelling rule.
    rows = [("2026-03-12", "09:30:00.123456789", " 12 ", "1.50", "x", "9"),
            ("2026-02-30", "09:30:00", "1e3", "NaN", "3", "4"),
            ("2026-03-12", "24:00:00", "+7", "1,234.5", "5", "6"),
            (None, None, "１２", "12.3400", None, "")]
    df = spark.createDataFrame(rows, "date string, time_m string, size string, price string, "
                                     "tr_seqnum string, tr_id string")
    good = conform_schema(df).orderBy(F.col("TR_ID").asc_nulls_last()).collect()
    assert len(good) == 2
    assert (good[0].TIME_M, good[0].SIZE, good[0].PRICE, good[0].TR_SEQNUM) == (34200123456, 12, 1.5, None)
    assert (good[1].DATE, good[1].SIZE, good[1].PRICE, good[1].TR_ID) == (None, None, 12.34, None)
    failed = sorted(r.FAILED for r in rejected_rows(df).collect())
    assert failed == ["DATE", "TIME_M"]


def test_uppercase_keeps_types(spark):
    df = spark.createDataFrame([(1, "a")], "size int, tr_id string")
    up = uppercase_columns(df)
    assert up.dtypes == [("SIZE", "int"), ("TR_ID", "string")]


def test_day_reload_replaces_only_delivered_days_and_survives_a_stray_partial_write(spark):
    target = tempfile.mkdtemp(prefix="run-days-", dir="/tmp") + "/t"
    rows = [(dt.date(2024, 3, d), 1, "D", "AAA", None, "@", 1, 1.0, "N", "00", i, i, "C", None)
            for i, d in enumerate([11, 12, 12])]
    first = spark.createDataFrame(rows, TRADE_SCHEMA)
    load_trade_days(first, target)
    # A crashed non-atomic writer could leave a stray file in a day folder.
    spark.createDataFrame(rows[1:2], TRADE_SCHEMA).drop("DATE").write.mode("append").parquet(
        f"{target}/DATE=2024-03-12")
    day12 = first.where(F.col("DATE") == dt.date(2024, 3, 12))
    load_trade_days(day12, target)
    load_trade_days(day12, target)
    got = spark.read.parquet(target).groupBy("DATE").count().collect()
    assert {r.DATE: r["count"] for r in got} == {dt.date(2024, 3, 11): 1, dt.date(2024, 3, 12): 2}


def test_folder_conformance_groups_files_by_layout(spark, drift_dir):
    from tapekit.operators.conform import FAILED, conform_trade_folder

    rows = conform_trade_folder(spark, drift_dir).collect()
    by_file = {r.FILE: r for r in rows}
    assert set(by_file) == {"clean.parquet", "nanos.parquet", "int32.parquet", "missing.parquet",
                            "bad_number.parquet", "bad_date.parquet", "wide.parquet"}
    assert by_file["nanos.parquet"].TIME_M == by_file["clean.parquet"].TIME_M
    assert by_file["wide.parquet"].TR_ID == 7 and by_file["int32.parquet"].SIZE == 100
    assert by_file["bad_number.parquet"].TR_ID is None
    assert getattr(by_file["bad_date.parquet"], FAILED) == "DATE"
    assert all(getattr(r, FAILED) is None for f, r in by_file.items() if f != "bad_date.parquet")


def test_clustered_partitioned_write_keeps_rows_and_sorts_files(spark):
    from tapekit.sources.sinks import sink_parquet
    days = [dt.date(2024, 3, 13), dt.date(2024, 3, 14), dt.date(2024, 3, 15)]
    df = (spark.range(3000)
          .select(F.element_at(F.array(*[F.lit(d) for d in days]), (F.col("id") % 3 + 1).cast("int")).alias("DATE"),
                  F.concat(F.lit("S"), (F.col("id") % 17).cast("string")).alias("SYM"),
                  (F.col("id") * 7919 % 1000).alias("T"))
          .repartition(8))
    plain, clustered = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink_parquet(df, plain + "/t", partition_by=["DATE"])
    sink_parquet(df, clustered + "/t", partition_by=["DATE"], cluster_by=["SYM", "T"])
    back = spark.read.parquet(clustered + "/t")
    assert back.count() == 3000 and back.exceptAll(spark.read.parquet(plain + "/t")).count() == 0
    for day in days:
        folder = f"{clustered}/t/DATE={day}"
        files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert len(files) <= len([f for f in os.listdir(f"{plain}/t/DATE={day}") if f.endswith(".parquet")])
        for f in files:
            keys = pq.read_table(os.path.join(folder, f), columns=["SYM", "T"]).to_pylist()
            pairs = [(r["SYM"], r["T"]) for r in keys]
            assert pairs == sorted(pairs)


def test_rewritten_files_hold_a_bounded_number_of_rows(spark):
    from tapekit.sources.sinks import rechunk_parquet
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    rechunk_parquet(spark.range(1000).coalesce(2), target, rows_per_file=70)
    sizes = [pq.read_metadata(os.path.join(target, f)).num_rows for f in os.listdir(target) if f.endswith(".parquet")]
    assert sum(sizes) == 1000 and max(sizes) == 70
