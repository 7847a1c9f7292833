"""Whitening, resampling and packing against brute force on small rows.  All texts and vectors are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from formtally.llm import queries
from formtally.llm.packing import pack, plan_sequences, sequences
from formtally.llm.resampling import resample
from formtally.llm.tokens import WordTokenizer, token_pieces
from formtally.llm.whitening import eigenvectors, fit_whitening, whiten, whitening_error

ODD = [None, "", "  \n\t", "word", "it's <|endoftext|> İ_é ½", "x" * 50_000, "ÄÖ 日本 🙂 \x00"]
LETTERS = "aB é日'.-1 \n_"


def tokenizer_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def mixed(seed, count, longest=400):
    pick = random.Random(seed)
    return ["".join(pick.choice(LETTERS) for _ in range(pick.randrange(longest))) for _ in range(count)]


@pytest.mark.parametrize("matrix", [
    np.zeros((3, 3)), np.eye(6), np.diag([5.0, 5, 1, 1, 0]), np.cov(np.random.default_rng(1).normal(size=(40, 300))),
    np.ones((12, 12)) + 1e-9 * np.diag(np.arange(12)),
])
def test_eigenvectors_are_exact(matrix):
    values, vectors = eigenvectors(matrix)
    scale = max(np.abs(values).max(), 1)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * scale)


def test_whitened_vectors_have_unit_covariance(spark):
    random_ = np.random.default_rng(3)
    good = (random_.normal(size=(200, 6)) @ random_.normal(size=(6, 6)) + 1000).tolist()
    odd = [None, [], [None] * 6, [float("nan")] * 6, [1.0, 2.0, float("inf"), 0.0, 0.0, 0.0], [1.0, 2.0]]
    vectors = spark.createDataFrame([(i, v, "kept") for i, v in enumerate(good + odd)], "vec_id long, embedding array<double>, whitened string")
    white = whiten(vectors, fit_whitening(vectors))
    assert white.columns == ["vec_id", "embedding", "whitened"]
    got = {r["vec_id"]: r["whitened"] for r in white.collect()}
    found = np.array([got[i] for i in range(200)])
    assert np.allclose(np.cov(found.T, bias=True), np.eye(6), atol=1e-9)
    # The only vector of its length has no variance, and the others no part in a fit.
    assert [got[200 + i] for i in range(6)] == [None] * 5 + [[]]
    assert whitening_error(white) < 1e-9


def test_whitening_query_derives_its_figures(spark, tmp_path):
    vectors = np.round(np.random.default_rng(5).normal(size=(50, 40)), 3).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(50, None), (51, [None] * 40), (52, vectors[0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    whole = np.floor(64 * np.array([*vectors, vectors[0]], dtype=np.float32).astype(float)).astype(int) + 1_000_000
    far = ((51 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert sorted(set(zip(got["vec_id"], got["deviation"]))) == sorted(set(zip([*range(50), 52], far)))
    assert len(got) == 51 * 32 and set(got["component"]) == set(range(1, 33)) and set(got["n"]) == {51}
    variances = np.linalg.eigvalsh(np.cov(whole.T, bias=True))[::-1]
    assert np.allclose(got.groupby("component")["explained"].first(), variances[:32] / variances.sum())
    assert got["identity_error"].max() < 1e-9


def words(text):
    lower = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_resampling_equals_brute_force(spark):
    texts = [*ODD, *mixed(7, 150), "z" * 64 + " " + "y" * 65]
    target = [*mixed(8, 5), None]
    rows = [(i if i else None, text, "r", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, rank int").repartition(5)
    buckets = [[zlib.crc32(w.encode()) % 10_000 for w in words(t)] for t in texts]
    corpus, wanted = (np.bincount([b for bs in lists for b in bs], minlength=10_000).tolist()
                      for lists in (buckets, [[zlib.crc32(w.encode()) % 10_000 for w in words(t)] for t in target]))
    gains = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + 10_000) / ((s + 1) * (sum(wanted) + 10_000)))) for s, t in zip(corpus, wanted)]
    expected = []
    for (doc_id, *_), own in zip(rows, buckets):
        weight = sum(gains[b] for b in own) // max(len(own), 1)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[3], r[0] or 0))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[:len(able) * 30 // 100])}
    assert len(ranks) > 10
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str((*r, ranks.get(r[0]))) for r in expected)


def test_resampling_draws_repeated_rows_one_by_one(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(7, text)] * 40, "doc_id long, text string")
    drawn = [r["rank"] for r in resample(docs, docs.limit(0), percent=25).collect()]
    assert sorted(r for r in drawn if r) == list(range(1, 11)) and drawn.count(None) == 30
    assert resample(docs.limit(0), docs).count() == 0


def test_tokens_equal_the_library():
    content = tokenizer_file()
    encoder, library = WordTokenizer(content), Tokenizer.from_str(content)
    for texts in (ODD, [t for t in ODD if t and "<|" not in t], mixed(9, 3000, 60), [None], []):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        parts = [p.tolist() for p in np.split(ids, np.cumsum(counts))][:len(texts)]
        assert parts == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packed_sequences_hold_every_document(spark):
    texts = [*ODD, *mixed(11, 120), *["the same text"] * 40]
    docs = spark.createDataFrame([(i % 90, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    content = tokenizer_file()
    pieces = token_pieces(docs, content, longest=200, end=1, with_ids=True)
    packed = pack(pieces, 200).cache()
    placed = sorted((r["sequence_id"], r["offset"], r["length"], r["ids"], r["ids_crc32"]) for r in packed.collect())
    ends = {}
    for sequence, offset, length, ids, checksum in placed:
        assert offset == ends.get(sequence, 0) and length == len(ids)
        assert checksum == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        ends[sequence] = offset + length
    assert max(ends.values()) <= 200 and len(ends) == -(-sum(ends.values()) // 200)
    library = Tokenizer.from_str(content)
    whole = sorted(library.encode(t or "", add_special_tokens=False).ids + [1] for t in texts)
    assert sorted(t for t in whole if len(t) <= 200) == sorted(ids for r, ids in ((r, r["ids"]) for r in packed.collect()) if r["start"] == 0 and ids[-1] == 1)
    assert sum(len(r["ids"]) for r in sequences(packed).collect()) == sum(map(len, whole))
    assert pack(pieces.limit(0), 200).columns == packed.columns


@pytest.mark.parametrize("lengths", [{100: 1}, {51: 1000, 49: 1000}, {34: 999, 33: 2001}, {60: 500, 39: 400, 30: 100, 1: 50}])
def test_plans_are_close_to_full(lengths):
    least = -(-sum(size * count for size, count in lengths.items()) // 100)
    longest_alone = sum(count for size, count in lengths.items() if size > 50)
    plan = plan_sequences(lengths, 100)
    assert plan.sequences <= max(least * 1.01 + 1, longest_alone + 1)
    assert sum(p.each > 0 for p in plan.placements) == len(plan.placements)
