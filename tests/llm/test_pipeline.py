"""Stages of the corpus pipeline on made-up documents, with columns that have the names of a stage's own."""

import random

import pytest

import corpus_pipeline
from funnelstar.llm.best_fit import evolve

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, spans int, n_lines int, items string, hits int, others string"


def made(doc_id, text, lang="en"):
    return (doc_id, text, lang, "s", len(text or ""), "a", 1, 2, "b", 3, "c")


@pytest.fixture
def words():
    rng = random.Random(3)
    return lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def run(spark, stage, rows, folder=""):
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = stage(spark, docs, folder)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert stage(spark, docs.limit(0), folder).count() == 0
    found = sorted((tuple(r) for r in kept.collect()), key=repr)
    assert all(r[5:] == rows[0][5:] for r in found)
    return [r[:5] for r in found]


def test_language_stage(spark, words):
    text = words(50)
    rows = [made(1, text), made(2, text, None), made(3, None), made(4, "12 ³!"), made(1, text)]
    assert [(r[0], r[2]) for r in run(spark, corpus_pipeline.in_a_language, rows)] == [(1, "en"), (1, "en"), (2, "en")]


def test_line_stage(spark, words):
    shared, own = words(12), [words(12) for _ in range(6)]
    rows = [made(i, f"{own[i]}\n{shared}") for i in range(6)] + [made(-1, shared), made(7, None)]
    got = {r[0]: (r[1], r[4]) for r in run(spark, corpus_pipeline.without_repeated_lines, rows)}
    assert got == {i: (own[i], len(own[i])) for i in range(5)} | {5: (rows[5][1], len(rows[5][1])), 7: ("", 0)}


def test_near_copy_stage(spark, words):
    text = words(200)
    rows = [made(4, text), made(2, text + " more"), made(3, words(200)), made(9, None), made(8, "")]
    assert [r[0] for r in run(spark, corpus_pipeline.without_near_copies, rows)] == [2, 3, 8, 9]


def test_benchmark_stage(spark, words, tmp_path):
    item, long = words(20), words(3000)
    spark.createDataFrame([("i", item), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [made(1, f"{words(30)} {item.upper()}"), made(2, f"{long} {item}"), made(3, words(40)), made(4, None)]
    assert run(spark, corpus_pipeline.without_benchmark_items, rows, str(tmp_path)) == sorted((r[:5] for r in rows[1:]), key=repr)


def test_sequence_stage(spark, words):
    docs = spark.createDataFrame([made(1, words(5000)), made(2, None), made(3, words(9))], COLUMNS)
    packed = corpus_pipeline.in_sequences(spark, docs, "").toPandas()
    assert set(packed["doc_id"]) == {1, 2, 3} and packed.groupby("sequence_id")["length"].sum().max() <= 2048


def test_crossover_finds_what_best_fit_misses():
    """Lengths that fill bins exactly by threes. Best fit by falling length puts the wrong ones together."""
    import numpy as np

    rng = np.random.default_rng(6)
    longest, middle = rng.integers(380, 490, 40), rng.integers(251, 300, 40)
    lengths = np.concatenate([longest, middle, 1000 - longest - middle])
    bins = lambda generations: evolve(lengths, 1000, [], generations, seed=1).max() + 1
    assert 40 <= bins(400) < bins(0) - 2
