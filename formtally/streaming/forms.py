"""Structured Streaming jobs over arriving form rows.

Sources are folders that receive Parquet files of new form rows in arrival
order (``read_form_stream``).  Every job keeps its progress in a checkpoint
folder, so a stopped job resumes where it left off without losing or repeating
rows.  Sinks are Parquet folders:

* append-only outputs use the file sink, whose commit log makes each micro-batch
  land exactly once;
* sums and counts are a table updated in place: each batch rewrites the buckets it touches
  and commits its batch id with them, so a replayed batch changes nothing;
* submissions without re-deliveries, late rows and alerts are such tables too, to which each batch adds a folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formtally.catalog import CATALOG_A, Catalog
from formtally.functions.periods import report_label, report_year
from formtally.operators.quality import late_days
from formtally.operators.rollup import attach_company, field_sums, metric_columns
from formtally.session import kept
from formtally.sources.buckets import BucketStore, merge_sums
from formtally.sources.tables import form_schema

SUM_KEYS = ["companyId", "period", "year"]
FILER_KEYS = ["companyId", "year", "label"]
UNIQUE = "unique"
SUBMISSION = ["form", "id"]
ALERTS, ALERT_SCHEMA = "alerts", "form string, id long, companyId long, period date, created_at timestamp"
LATE, LATE_SCHEMA = "late", f"{ALERT_SCHEMA}, days_late int"


def read_form_stream(spark: SparkSession, folder: str, form: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of one form's rows from Parquet files arriving in ``folder``, oldest first.

    A batch takes all files that have arrived since the last one.  Every batch writes state and may rewrite
    sums, so a backlog read file by file would cost that for each file; ``files_per_batch`` sets a limit."""
    reader = spark.readStream.schema(form_schema(form))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _adding(sink: str, table: str, sums: Callable[[DataFrame], DataFrame], keys: list[str]):
    """Adds the sums of each batch to a table at ``sink``, and each batch only once."""
    def add(batch: DataFrame, batch_id: int) -> None:
        store = BucketStore(batch.sparkSession, sink)
        record = store.record()
        if record.mark is None or int(record.mark) < batch_id:
            store.commit(merge_sums(store, record, table, sums(batch), keys), str(batch_id))
    return add


def quarterly_sums(rows: DataFrame, sink: str, checkpoint: str, catalog: Catalog = CATALOG_A, available_now: bool = True) -> StreamingQuery:
    """Keep RA field sums per company and period date up to date as rows arrive.

    Every batch adds its sums to the table at ``sink`` in place and commits its number with them, so a batch
    that is replayed after a stop changes nothing.  Read the result with ``read_quarterly_sums``."""
    add = _adding(sink, "sums", lambda batch: field_sums(batch, "RA", catalog), SUM_KEYS)
    return _run(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), available_now)


def read_quarterly_sums(spark: SparkSession, sink: str, companies: DataFrame, catalog: Catalog = CATALOG_A) -> DataFrame:
    """The catalog's RA metrics per registered company and period date, under the company's present name."""
    store = BucketStore(spark, sink)
    schema = field_sums(spark.createDataFrame([], form_schema("RA")), "RA", catalog).schema
    sums = store.read(store.record(), "sums", schema)
    named = attach_company(sums.select("companyId", "period", "year", report_label("period").alias("label"), *metric_columns(catalog, "RA")), companies)
    return named.select("companyId", "name", "inn", "period", "year", "label", *catalog.names("RA"))


def dedup_forms(rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Drop re-delivered submissions: each id is emitted once, all columns unchanged, append-only.

    Only ids are compared, within the batch and with those emitted before; a row moves only if its id comes
    again.  Every batch adds a folder to the table at ``sink`` and commits its number with it, so a batch
    that is replayed after a stop emits nothing twice.  Read the result with ``read_unique``."""
    def add(batch: DataFrame, batch_id: int) -> None:
        store = BucketStore(batch.sparkSession, sink)
        record = store.record()
        if record.mark is not None and int(record.mark) >= batch_id:
            return
        emitted = store.read(record, UNIQUE, batch.schema).select("id", F.lit(True).alias("emitted"))
        ids = batch.select("id", F.lit(False).alias("emitted")).unionByName(emitted)
        again = kept(ids.groupBy("id").agg(F.count(F.lit(1)).alias("times"), F.max("emitted").alias("emitted"))
                     .where("times > 1").select(F.col("id").alias("known"), "emitted"), "repeated-ids")
        same = F.col("id").eqNullSafe(F.col("known"))
        once = batch.join(again, same, "left_anti")
        first = batch.join(again.where("not emitted"), same, "left_semi").dropDuplicates(["id"])
        store.commit(store.append(record, UNIQUE, once.unionByName(first)), str(batch_id))

    return _run(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), available_now)


def read_unique(spark: SparkSession, sink: str, form: str) -> DataFrame:
    """The rows of one form that ``dedup_forms`` has emitted so far."""
    store = BucketStore(spark, sink)
    return store.read(store.record(), UNIQUE, form_schema(form))


def _tagged(streams: dict[str, DataFrame]) -> DataFrame:
    parts = [
        s.select(F.lit(form).alias("form"), "id", "companyId", "period", "created_at")
        for form, s in streams.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _once_each(sink: str, table: str):
    """Adds the submissions of each batch to a table at ``sink``: each form and id once, and each batch only once.

    Those emitted before come in as form and id alone."""
    def add(batch: DataFrame, batch_id: int) -> None:
        store = BucketStore(batch.sparkSession, sink)
        record = store.record()
        if record.mark is not None and int(record.mark) >= batch_id:
            return
        emitted = store.read(record, table, batch.schema).select(*SUBMISSION, F.lit(True).alias("emitted"))
        both = batch.withColumn("emitted", F.lit(False)).unionByName(emitted, allowMissingColumns=True)
        others = [c for c in batch.columns if c not in SUBMISSION]
        new = both.groupBy(*SUBMISSION).agg(F.max("emitted").alias("emitted"), *[F.first(c).alias(c) for c in others]).where("not emitted")
        store.commit(store.append(record, table, new.select(*batch.columns)), str(batch_id))
    return add


def _read_submissions(spark: SparkSession, sink: str, table: str, schema: str) -> DataFrame:
    store = BucketStore(spark, sink)
    return store.read(store.record(), table, spark.createDataFrame([], schema).schema)


def split_late_rows(streams: dict[str, DataFrame], main_sink: str, late_sink: str, checkpoint: str,
                    available_now: bool = True) -> list[StreamingQuery]:
    """Route rows arriving 90 days or more after their period to a side table (one row
    per form and id, with days_late); on-time rows go unchanged to a main table per form.

    Read the side table with ``read_late_rows``."""
    late = _tagged(streams).withColumn("days_late", late_days()).where(F.col("days_late") >= 0)
    queries = [_run(late.writeStream.option("checkpointLocation", f"{checkpoint}/late").foreachBatch(_once_each(late_sink, LATE)), available_now)]
    for form, stream in streams.items():
        on_time = stream.where(late_days() < 0)
        queries.append(_run(
            on_time.writeStream.outputMode("append").format("parquet").option("path", f"{main_sink}/{form}")
            .option("checkpointLocation", f"{checkpoint}/main-{form}"), available_now,
        ))
    return queries


def read_late_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The late rows so far.  Columns: form, id, companyId, period, created_at, days_late."""
    return _read_submissions(spark, sink, LATE, LATE_SCHEMA)


def filers_per_quarter(rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count companies with at least one RA row per report quarter, continuously; late
    rows still count in their quarter.

    The table at ``sink`` holds the number of rows of each company and quarter, so a batch is
    reduced to that before anything moves.  Read the result with ``read_filers``."""
    filed = rows.select(
        "companyId", report_year("period").alias("year"), report_label("period").alias("label")
    ).where(F.col("label").isNotNull())
    add = _adding(sink, "filers", lambda batch: batch.groupBy(*FILER_KEYS).agg(F.count(F.lit(1)).alias("rows")), FILER_KEYS)
    return _run(filed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), available_now)


def read_filers(spark: SparkSession, sink: str) -> DataFrame:
    """Companies with at least one row so far per report quarter.  Columns: year, label, companies."""
    store = BucketStore(spark, sink)
    filed = store.read(store.record(), "filers", spark.createDataFrame([], "companyId long, year long, label string, rows long").schema)
    return filed.groupBy("year", "label").agg(F.count(F.lit(1)).alias("companies"))


def orphan_alerts(streams: dict[str, DataFrame], companies: DataFrame, sink: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Alert once per form and submission id naming a company missing from the register.

    Read the alerts with ``read_alerts``."""
    register = companies.select(F.col("id").alias("companyId"))
    alerts = _tagged(streams).join(register, "companyId", "left_anti").select("form", "id", "companyId", "period", "created_at")
    return _run(alerts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_once_each(sink, ALERTS)), available_now)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts so far.  Columns: form, id, companyId, period, created_at."""
    return _read_submissions(spark, sink, ALERTS, ALERT_SCHEMA)
