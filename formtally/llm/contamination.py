"""Documents that hold test items of a benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame

from formtally.llm.passages import find_passages


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, containment, first_word, last_word.

    A document leaks an item when it holds 75 % or more of the item's distinct five-word
    shingles.  Null and blank texts and items leak nothing."""
    return find_passages(docs, benchmark)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no benchmark item, with all their columns."""
    return docs.join(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
