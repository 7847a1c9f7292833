"""Command-line export of one report.

    python -m formtally.export --profile dense --tables /data/platform \\
        --roster /data/companies.csv --out /exports/dense.csv --start 2024-03-01 --end 2024-06-01

``--tables`` is a folder of Parquet tables (companies, form_ra, form_oz,
form_rcp).  The roster is the CSV file as delivered: the dense and keyed
profiles find the ref and INN columns by header name, the sparse profile takes
them from fixed positions.  Empty ``--start``/``--end`` use the profile's
defaults relative to ``--as-of`` (default: today).  ``--out`` becomes one CSV file;
with ``--parts`` it is a folder of part files that, concatenated in name order, are
that file.  The sparse profile fails if ``--out`` exists, the others replace it.
"""

from __future__ import annotations

import argparse
import datetime as dt

from formtally.operators import roster as R
from formtally.operators.records import csv_records
from formtally.plans import reports
from formtally.session import build_session
from formtally.sources import sinks
from formtally.sources.roster_file import read_roster_lines
from formtally.sources.tables import load_tables


def run(spark, profile: str, tables_dir: str, roster_path: str, out: str,
        start: str | None = None, end: str | None = None, as_of: str | None = None,
        one_file: bool = True) -> None:
    tables = load_tables(spark, tables_dir)
    lines = csv_records(read_roster_lines(spark, roster_path))
    as_of = as_of or dt.date.today().isoformat()
    if profile == "dense":
        report = reports.report_dense(tables, R.roster_by_name(lines), start, end, as_of)
        sinks.export_dense_report(report, out, one_file)
    elif profile == "keyed":
        report = reports.report_keyed(tables, R.roster_by_name(lines), start, end, as_of)
        sinks.export_keyed_report(report, out, one_file)
    elif profile == "sparse":
        rows = reports.sparse_rows(tables, R.roster_by_position(lines))
        sinks.export_sparse_report(rows, out, one_file)
    else:
        raise ValueError(f"unknown profile {profile}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Export a company quality report as CSV.")
    parser.add_argument("--profile", choices=("dense", "keyed", "sparse"), default="dense")
    parser.add_argument("--tables", required=True)
    parser.add_argument("--roster", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--start", default=None)
    parser.add_argument("--end", default=None)
    parser.add_argument("--as-of", default=None)
    parser.add_argument("--parts", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.profile, args.tables, args.roster, args.out, args.start, args.end, args.as_of, not args.parts)


if __name__ == "__main__":
    main()
