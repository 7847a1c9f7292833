"""The corpus jobs with their production settings, each over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formtally.llm.contamination import benchmark_leaks
from formtally.llm.language import identify_languages, learn_languages
from formtally.llm.licenses import license_notices
from formtally.llm.likelihood import score_texts
from formtally.llm.lines import without_repeated_lines
from formtally.llm.neighbours import nearest_neighbours
from formtally.llm.overlap import similar_groups
from formtally.llm.packing import pack
from formtally.llm.pieces import PieceModel, decode_texts, encode_texts
from formtally.llm.resampling import resample
from formtally.llm.secrets import secret_spans
from formtally.llm.storage import stored
from formtally.llm.tokens import token_pieces
from formtally.llm.toxicity import learn_toxicity, score_toxicity
from formtally.llm.whitening import fit_table, fit_whitening, whiten, whitening_error

#: Tokens of a training sequence, and the id that closes each document in it.
SEQUENCE_TOKENS = 4096
DOCUMENT_END = 1


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose word-shingle sets overlap by 75 % or more."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return benchmark_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices that stand in documents."""
    return license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    Columns: doc_id, held_out (the model may not have seen its label), lang_pred, score."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones.

    Columns: doc_id, held_out (the model may not have seen its label), score, predicted (1 from 0.3)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    model = learn_toxicity(docs, labels)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text that they decode to.

    ``model_path`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    model = PieceModel(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = stored(encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), model), "piece-ids")
    return decode_texts(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans as text."""
    found = secret_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of several lines that earlier documents hold."""
    return without_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How usual each document is for the corpus, by a network trained on all documents."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the first 32 principal components of all embeddings, scaled to variance 1.

    Entries are first rounded down to 64ths and shifted to positive integers, so that their sums are exact;
    vectors with an entry that is null, not finite or beyond 2**43 are left out.  Columns: vec_id, component
    (from 1), n (vectors), deviation (n*n times the squared distance from the mean; null beyond 64 bits),
    whitened, explained (part of all variance) and identity_error (of the whitened vectors' covariance)."""
    usable = "forall(embedding, c -> c is not null and abs(c) < 8796093022208)"
    fixed = stored(spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(usable)
                   .select("vec_id", F.expr("transform(embedding, c -> floor(64 * double(c)) + 1000000)").alias("x")), "fixed-point-vectors")
    fits = fit_whitening(fixed, "x")
    white = stored(whiten(fixed, fits, "x"), "whitened-vectors")
    fit = fit_table(spark, fits)
    deviation = "aggregate(zip_with(x, sums, (c, s) -> n * c - s), 0L, (sum, d) -> try_add(sum, try_multiply(d, d)))"
    measured = white.join(F.broadcast(fit), F.size("x") == fit["length"]).withColumn("deviation", F.expr(deviation))
    rows = measured.select("vec_id", "n", "deviation", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained",
                       F.lit(whitening_error(white)).alias("identity_error"))


def target_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts: every document with its weight and rank."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens.

    ``tokenizer_path`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    pieces = token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, SEQUENCE_TOKENS, DOCUMENT_END)
    return pack(stored(pieces, "token-pieces"), SEQUENCE_TOKENS)
