"""The corpus pipeline over small and odd tables.  All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: ``row``, ``id`` and ``gone`` are also names that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, id string, gone int"


def prose(seed, words=80):
    pick = random.Random(seed)
    return " ".join(pick.choice("bcdfgh") + pick.choice("aeiou") + pick.choice("lmnrst") + pick.choice("aeiou") + pick.choice("kptz")
                    for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", None, len(text or ""), "r", None, 1) for i, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose(100, 30)), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def after(spark, folder, docs, upto):
    for _, stage in corpus_pipeline.STAGES[:upto]:
        docs = stage(spark, docs, folder)
    return docs


def test_stages_drop_what_they_find_and_keep_the_rest(spark, folder):
    near = prose(1).split()
    near[40] = "changed"
    shared = "\n".join(prose(50 + i, 12) for i in range(12))
    docs = table(spark, [
        (0, prose(0)), (1, prose(1)), (2, " ".join(near)), (3, "123 456"), (4, None), (5, ""),
        (6, f"{prose(6)} {prose(100, 30)} {prose(7)}"), (7, f"{prose(8)}\n{shared}\n{prose(9)}"), (8, f"{prose(10)}\n{shared}\n{prose(11)}"),
    ])
    kept = after(spark, folder, docs, 4)
    assert kept.columns == docs.columns
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert set(rows) == {0, 1, 7, 8}
    assert all(rows[i]["n_chars"] == len(rows[i]["text"]) for i in rows)
    assert shared in rows[7]["text"] and len(rows[8]["text"]) < len(rows[7]["text"]) - len(shared) / 2


def test_repeated_and_missing_ids_neither_add_nor_lose_rows(spark, folder):
    docs = table(spark, [(1, prose(1)), (1, prose(1)), (1, prose(2)), (None, prose(3)), (2, prose(4))])
    kept = after(spark, folder, docs, 4).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted(
        [(1, prose(1)), (1, prose(1)), (1, prose(2)), (0, prose(3)), (2, prose(4))])


def test_documents_without_labels_are_kept(spark, folder):
    docs = table(spark, [(0, prose(0)), (1, "123"), (2, None), (3, "Ä 1")]).withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"]: r["lang"] for r in after(spark, folder, docs, 1).collect()} == {0: "und", 3: "und"}


def test_an_empty_table_stays_empty(spark, folder):
    assert after(spark, folder, table(spark, []), 5).count() == 0
