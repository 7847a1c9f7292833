"""End-to-end export from a roster CSV file to the report file."""

import csv
import io
import os
import tempfile

import pytest

from formtally import export
from formtally.catalog import CATALOG_B, REPORT_HEADER
from formtally.operators import roster as R
from formtally.plans import jobs, reports
from formtally.sources.tables import load_tables


def write_roster_file(spark, source_dir, path):
    # The roster file rebuilt from its raw lines, with a byte-order mark and CRLF line ends.
    lines = [r["line"] for r in load_tables(spark, source_dir).roster_lines.orderBy("line_no").collect()]
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join(lines) + "\r\n")


def read_file(path):
    with open(path, encoding="utf-8", newline="") as file:
        return file.read().removesuffix("\n").split("\n")


def test_dense_export_from_roster_file(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="export-")
    roster = f"{scratch}/companies.csv"
    write_roster_file(spark, sf001, roster)
    out = f"{scratch}/dense"
    export.run(spark, "dense", sf001, roster, out, "2024-03-01", "2024-06-01")
    lines = read_file(out)
    assert lines[0] == "ОрганизацияСсылка,ОрганизацияНазвание,ОрганизацияИНН,Год,Период,Показатель,Значение"
    t = load_tables(spark, sf001)
    expected = reports.report_dense(t, t.roster, "2024-03-01", "2024-06-01")
    assert len(lines) - 1 == expected.count()
    assert all(line.rsplit(",", 1)[1].endswith(".0") or "." in line.rsplit(",", 1)[1] for line in lines[1:])


def test_keyed_export_values_are_plain(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="export-")
    roster = f"{scratch}/companies.csv"
    write_roster_file(spark, sf001, roster)
    out = f"{scratch}/keyed"
    export.run(spark, "keyed", sf001, roster, out, "2024-03-01", "2024-06-01")
    lines = read_file(out)
    t = load_tables(spark, sf001)
    assert len(lines) - 1 == reports.report_keyed(t, t.roster, "2024-03-01", "2024-06-01").count()
    assert not any("E" in line.rsplit(",", 1)[1] or line.endswith(".0") for line in lines[1:])


def test_export_run_writes_the_keyed_report_of_the_snapshot(spark, sf001, tmp_path):
    target = f"{tmp_path}/report.csv"
    for _ in range(2):  # the second run replaces the file
        records = jobs.report_export_run(spark, sf001, target)
    t = load_tables(spark, sf001)
    rows = reports.report_keyed(t, R.roster_by_name(t.roster_lines), "2021-06-01", None, jobs.RUN_DATE).collect()
    place = {name: i for i, name in enumerate(CATALOG_B.names())}
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(REPORT_HEADER.values())
    for r in sorted(rows, key=lambda r: (r["ref"], r["year"], r["label"], place[r["metric"]])):
        value = int(r["value"]) if r["value"] == int(r["value"]) else r["value"]
        writer.writerow([*r[:-1], value])
    # Names that begin with white space are quoted, which Python's writer leaves out.
    expected = [r for r in csv.reader(io.StringIO(out.getvalue()))]
    text = "\n".join(read_file(target))
    assert [r for r in csv.reader(io.StringIO(text))] == expected
    assert not [line for line in text.split("\n") if line.split(",")[1][:1].isspace()]
    got = {r["record_no"]: r["record"] for r in records.collect()}
    assert [got[i] for i in range(len(got))] == text.split("\n")
    assert os.listdir(tmp_path) in (["report.csv"], [".report.csv.crc", "report.csv"], ["report.csv", ".report.csv.crc"])


def test_sparse_report_loads_the_latest_entries_strictly(spark, sf001, tmp_path):
    target = f"{tmp_path}/sparse.csv"
    rows = jobs.report_sparse(spark, sf001, target)
    assert rows.count() == len(read_file(target)) > 0
    with pytest.raises(FileExistsError):
        jobs.report_sparse(spark, sf001, target)
    t = load_tables(spark, sf001)
    with pytest.raises(Exception, match="roster violates its load rules"):
        jobs._exported(reports.sparse_rows(t, t.roster), None, f"{tmp_path}/none.csv")
    assert not os.path.exists(f"{tmp_path}/none.csv")
