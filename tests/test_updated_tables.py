"""Tables that are updated in place: the incremental report and the sums behind it.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formtally.plans import incremental, reports
from formtally.sources.buckets import BucketStore, Record, merge_sums
from formtally.sources.tables import Tables, form_schema, load_tables
from formtally.streaming.forms import filers_per_quarter, quarterly_sums, read_filers, read_form_stream
from frames import assert_same, spark_rows


def sums(spark, rows):
    return spark.createDataFrame(rows, "key long, v long")


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    store = BucketStore(spark, str(tmp_path / "table"))
    record = merge_sums(store, store.record(), "t", sums(spark, [(i, 1) for i in range(50)]), ["key"])
    assert store.record().number == 0  # nothing is visible before the commit
    store.commit(record, "a")
    before = store.record()
    assert before.mark == "a" and len(before.folders["t"]) > 10
    changed = merge_sums(store, before, "t", sums(spark, [(7, 5)]), ["key"])
    assert sum(changed.folders["t"][b] != f for b, f in before.folders["t"].items()) == 1
    store.commit(changed, "b")
    with pytest.raises(Exception):  # another run has committed since ``before`` was read
        store.commit(before, "c")
    got = {r["key"]: r["v"] for r in store.read(store.record(), "t", sums(spark, []).schema).collect()}
    assert got == {i: 6 if i == 7 else 1 for i in range(50)} and store.record().mark == "b"


def test_increments_equal_the_full_report(spark, sf001, tmp_path):
    t, path = load_tables(spark, sf001), str(tmp_path / "report")
    marks = [incremental.run_increment(spark, t, t.roster, path, cut, "2021-06-01")
             for cut in (dt.datetime(2023, 5, 1), dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 1), dt.datetime(2028, 1, 1))]
    assert marks[1] == marks[2] and BucketStore(spark, path).record().number == 3
    for as_of in ("2026-01-15", "2026-08-01"):  # a later run date extends every grid
        full = reports.report_keyed(t, t.roster, "2021-06-01", None, as_of)
        kept = incremental.read_report(spark, path, "2021-06-01", None, as_of)
        assert_same(spark_rows(kept, full.columns), spark_rows(full, full.columns))


def test_a_batch_with_a_bad_inn_leaves_the_table_alone(spark, tmp_path):
    companies = spark.createDataFrame([(1, "a", "12"), (2, "b", "x")], "id long, name string, inn string")
    roster = spark.createDataFrame([(1, "r", "12")], "line_no long, ref string, inn string")

    def forms(*ids):
        row = [(i, i, dt.date(2024, 3, 1), dt.datetime(2024, 3, i)) for i in ids]
        rows = spark.createDataFrame(row, "id long, companyId long, period date, created_at timestamp")
        return {f: rows.select("*", *[F.lit(1).cast("decimal(18,2)").alias(c.name) for c in form_schema(f).fields[4:]]) for f in ("RA", "OZ", "RCP")}

    path = str(tmp_path / "report")
    mark = incremental.run_increment(spark, Tables(companies, forms(1)), roster, path, dt.datetime(2024, 3, 1, 12), "2024-01-01")
    with pytest.raises(ValueError, match="input rules"):
        incremental.run_increment(spark, Tables(companies, forms(1, 2)), roster, path, dt.datetime(2024, 3, 5), "2024-01-01")
    assert BucketStore(spark, path).record().mark == mark
    report = incremental.read_report(spark, path, "2024-01-01", "2024-02-01")
    assert report.count() == 33 and report.where("value != 0").count() > 20


def test_a_backlog_of_files_is_one_batch(spark, tmp_path):
    row = [1, 5, dt.date(2024, 3, 1), dt.datetime(2024, 4, 1)]
    rows = spark.createDataFrame([row + [None] * (len(form_schema("RA")) - 4)] * 6, form_schema("RA")).repartition(6)
    for _ in range(2):
        rows.write.mode("append").parquet(str(tmp_path / "arrived"))
        stream = read_form_stream(spark, str(tmp_path / "arrived"), "RA")
        quarterly_sums(stream, str(tmp_path / "sums"), str(tmp_path / "progress")).awaitTermination()
    assert BucketStore(spark, str(tmp_path / "sums")).record().number == 2


def test_filers_are_counted_without_stream_state(spark, tmp_path):
    incoming, sink, checkpoint = (f"{tmp_path}/{name}" for name in ("incoming", "filers", "checkpoint"))
    for companies in ([1, 1, 2], [2, 3]):
        rows = [(i, company, dt.date(2024, 3, 31), dt.datetime(2024, 4, 1)) for i, company in enumerate(companies)]
        filed = spark.createDataFrame(rows, "id long, companyId long, period date, created_at timestamp")
        filed.write.mode("append").parquet(incoming)
        query = filers_per_quarter(read_form_stream(spark, incoming, "RA"), sink, checkpoint)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    assert [tuple(r) for r in read_filers(spark, sink).collect()] == [(2024, "Q1", 3)]


def test_merged_sums_move_once(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(BucketStore, "write", lambda store, record, table, rows, key, buckets: written.append(rows) or record)
    merge_sums(BucketStore(spark, str(tmp_path)), Record(), "sums", spark.range(100).selectExpr("id AS k", "id AS n"), ["k"])
    # They are dealt to the buckets that the table is written in, and added up there.
    assert "bucket" in written[0].columns
    assert written[0]._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
