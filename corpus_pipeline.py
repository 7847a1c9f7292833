"""Prepares a corpus of documents for training a language model.

Each stage takes all documents that the one before it kept and writes its result before the next
one reads it: texts without letters go, repeated passages go, one document of each group of near
duplicates stays, documents that leak benchmark items go, and the rest is encoded."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formtally.llm.contamination import without_leaks
from formtally.llm.language import UNKNOWN, identify_languages, learn_languages
from formtally.llm.lines import without_repeated_lines
from formtally.llm.overlap import similar_groups
from formtally.llm.pieces import PieceModel, decode_texts, encode_texts
from formtally.llm.storage import stored


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters.  ``lang`` becomes the prediction, which is ``und`` if no document has a label.

    Whole rows pass through the prediction, so repeated and missing ids neither add nor lose any."""
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")
    found = identify_languages(rows, learn_languages(docs), id_col="row", keep_text=True) \
        .where((F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    return found.select(*[F.col({"lang": "lang_pred", "text": "text"}.get(c, f"row.{c}")).alias(c) for c in docs.columns])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; documents of which nothing is left go."""
    left = without_repeated_lines(docs).where("removed_chunks = 0 or trim(text) != ''")
    return left.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates.

    Rows with one id are one document and stay together; rows without an id stay."""
    others = similar_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to.

    The ids are written first, so that no machine runs the workers of both steps at once."""
    model = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return decode_texts(stored(encode_texts(docs, model), "piece-ids"), model)


STAGES = [
    ("language", keep_identified),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    return reduce(lambda docs, stage: stored(stage[1](spark, docs, sf_dir), stage[0].replace(" ", "-")),
                  STAGES, spark.read.parquet(f"{sf_dir}/documents.parquet"))
