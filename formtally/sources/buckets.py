"""Tables that are updated in place, a few buckets of rows at a time.

Rows are spread over a fixed number of buckets by the hash of a key.  An update writes the buckets that it
changes to new folders and then commits a small record that says where every bucket lies.  The
record appears as a whole or not at all, so readers see the state before the update or after it.
A run that stops before its commit leaves folders that no record names.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formtally.session import hadoop_path, move_file


@dataclass(frozen=True)
class Record:
    """What is committed: the number of the record, the caller's mark, and each table's folders by bucket."""

    number: int = 0
    mark: str | None = None
    folders: dict[str, dict[str, str]] = field(default_factory=dict)


class BucketStore:
    """Tables under ``path`` that change together.  The number of buckets stays as it was at first."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def dealt(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` with their ``bucket``, each bucket in one task."""
        return rows.withColumn("bucket", self.bucket(key)).repartition("bucket")

    def buckets_of(self, rows: DataFrame, key: str) -> list[int]:
        """The buckets that the keys of ``rows`` fall in."""
        return [r[0] for r in rows.select(self.bucket(key)).distinct().collect()]

    def record(self) -> Record:
        """The latest commit."""
        place, files = hadoop_path(self.spark, f"{self.path}/commits")
        names = [s.getPath().getName() for s in files.listStatus(place)] if files.exists(place) else []
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(".")]
        if not numbers:
            return Record()
        text = self.spark.read.text(f"{self.path}/commits/{max(numbers):09d}.json", wholetext=True).first()[0]
        return Record(max(numbers), **json.loads(text))

    def read(self, record: Record, table: str, schema: T.StructType, buckets: list[int] | None = None) -> DataFrame:
        """A table as ``record`` has it, or only some of its buckets."""
        folders = record.folders.get(table, {})
        wanted = [folder for bucket, folder in folders.items() if buckets is None or int(bucket) in buckets]
        return self.spark.read.schema(schema).parquet(*wanted) if wanted else self.spark.createDataFrame([], schema)

    def write(self, record: Record, table: str, rows: DataFrame, key: str, buckets: list[int]) -> Record:
        """Write ``rows`` as the new content of ``buckets``.  Returns the record to commit.

        Rows that already have come through ``dealt`` do not move again."""
        folder = f"{self.path}/{table}/{uuid.uuid4().hex[:12]}"
        placed = rows if "bucket" in rows.columns else self.dealt(rows, key)
        placed.write.partitionBy("bucket").parquet(folder)
        place, files = hadoop_path(self.spark, folder)
        written = {s.getPath().getName().removeprefix("bucket=") for s in files.listStatus(place) if s.isDirectory()}
        kept = {b: f for b, f in record.folders.get(table, {}).items() if int(b) not in buckets}
        return Record(record.number, record.mark, {**record.folders, table: {**kept, **{b: f"{folder}/bucket={b}" for b in written}}})

    def append(self, record: Record, table: str, rows: DataFrame) -> Record:
        """Add ``rows`` to a table that only grows, whose folders are numbered as they come.  Returns the record to commit."""
        folder = f"{self.path}/{table}/{uuid.uuid4().hex[:12]}"
        rows.write.parquet(folder)
        folders = record.folders.get(table, {})
        return Record(record.number, record.mark, {**record.folders, table: {**folders, str(len(folders)): folder}})

    def commit(self, record: Record, mark: str) -> None:
        """Make ``record`` the state that readers see.  Fails if another run has committed meanwhile."""
        draft, files = hadoop_path(self.spark, f"{self.path}/commits/draft-{uuid.uuid4().hex[:12]}")
        out = files.create(draft)
        out.write(bytearray(json.dumps({"mark": mark, "folders": record.folders}), "utf-8"))
        out.close()
        target, _ = hadoop_path(self.spark, f"{self.path}/commits/{record.number + 1:09d}.json")
        move_file(self.spark, draft, target, overwrite=False)


def merge_sums(store: BucketStore, record: Record, table: str, sums: DataFrame, keys: list[str]) -> Record:
    """Add ``sums`` (a row per ``keys``, the first of which names the bucket) to a table of such sums."""
    touched = store.buckets_of(sums, keys[0])
    if not touched:
        return record
    # A key has two rows at most, so adding them up first would save nothing on the way to the buckets.
    both = store.dealt(store.read(record, table, sums.schema, touched).unionByName(sums), keys[0])
    values = [c for c in sums.columns if c not in keys]
    merged = both.groupBy("bucket", *keys).agg(*[F.sum(c).alias(c) for c in values]).select(*sums.columns, "bucket")
    return store.write(record, table, merged, keys[0], touched)
