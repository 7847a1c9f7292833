"""Source tables of the reporting platform, read with declared types.

Every table is read lazily; nothing here triggers a job.  Types are normalised
to the declared model so that every downstream operator can rely on them:

* ``companies``: ``id bigint, name string, inn string`` (INN stays text);
* form tables: ``id, companyId bigint, period date, created_at timestamp,
  fieldN decimal(18,2)``; a timestamp ``period`` is read as its date;
* ``roster``: the roster file parsed into text columns plus ``line_no``;
* ``roster_lines``: the roster file as raw text lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formtally.catalog import FORM_FIELDS, FORM_TABLE
from formtally.session import hadoop_path

FIELD_TYPE = T.DecimalType(18, 2)

COMPANY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("inn", T.StringType()),
])


def form_schema(form: str) -> T.StructType:
    """Declared schema of one form table."""
    return T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("companyId", T.LongType()),
            T.StructField("period", T.DateType()),
            T.StructField("created_at", T.TimestampType()),
        ]
        + [T.StructField(f"field{n}", FIELD_TYPE) for n in FORM_FIELDS[form]]
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast columns to the declared types where they differ; keep other columns.

    A declared column that is missing fails here, naming the column."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    cols = []
    for name in df.columns:
        target = next((f.dataType for f in schema.fields if f.name == name), None)
        if target is None or present[name] == target:
            cols.append(F.col(name))
        elif isinstance(target, T.DateType):
            cols.append(F.to_date(F.col(name)).alias(name))
        else:
            cols.append(F.col(name).cast(target).alias(name))
    return df.select(*cols)


def table_path(spark: SparkSession, source_dir: str, name: str) -> str | None:
    """Where a table lies: ``<name>.parquet``, or ``<name>`` as snapshots write it; None if neither is there."""
    for path in (f"{source_dir.rstrip('/')}/{name}.parquet", f"{source_dir.rstrip('/')}/{name}"):
        place, files = hadoop_path(spark, path)
        if files.exists(place):
            return path
    return None


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, source_dir, name) or f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The platform's tables as lazy DataFrames."""

    companies: DataFrame
    forms: dict
    roster: DataFrame | None = None
    roster_lines: DataFrame | None = None

    def form(self, code: str) -> DataFrame:
        return self.forms[code]


def load_tables(spark: SparkSession, source_dir: str) -> Tables:
    """Read the company register, the three form tables and the roster from a folder
    of Parquet tables named ``<table>.parquet``, or from a snapshot's folder.  The two
    roster tables may be missing.

    Also turns off constraint propagation in the session: the report plans carry
    many aliased metric columns, and inferring constraints over them costs more
    optimizer time and memory than the few null filters it would add."""
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    companies = conform(read_table(spark, source_dir, "companies"), COMPANY_SCHEMA)
    forms = {
        code: conform(read_table(spark, source_dir, table), form_schema(code))
        for code, table in FORM_TABLE.items()
    }
    return Tables(
        companies=companies,
        forms=forms,
        **{name: read_table(spark, source_dir, name) for name in ("roster", "roster_lines") if table_path(spark, source_dir, name)},
    )
