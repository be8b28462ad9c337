"""Text quality on made-up texts: good ones, of which some are trusted, and three kinds of junk."""

import random

import pytest

from funnelstar.llm.quality import fit_quality, score_quality


def texts(n, good_share):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    made = []
    for i in range(n):
        chosen = rng.choices(words, k=rng.randint(30, 90))
        good = rng.random() < good_share
        kind = rng.randrange(3)
        text = (
            ". ".join(" ".join(chosen[j:j + 9]).capitalize() for j in range(0, len(chosen), 9)) if good
            else " | ".join(chosen) if kind == 0 else " ".join(chosen).upper() + "!!" if kind == 1 else " ".join(chosen[:4] * 12)
        )
        made.append((i, text, good, 0.0))
    return made


@pytest.fixture(scope="module")
def rows():
    return texts(1200, 0.7)


def test_unlabelled_good_texts_are_not_taken_as_bad(spark, rows):
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, good boolean, score double")
    trusted = docs.where("good and doc_id % 4 = 0")
    model = fit_quality(docs.where("doc_id % 5 > 0"), trusted.unionByName(trusted))
    assert abs(model.prior - 0.7) < 0.06
    found = {r["doc_id"]: r["score"] for r in score_quality(docs, model, carry=("doc_id", "good", "score")).collect()}
    assert len(found) == 1201 and all(0 <= s <= 1 for s in found.values())
    held_out = [(found[i] > 0.5) == good for i, _, good, _ in rows if i % 5 == 0]
    assert sum(held_out) > 0.97 * len(held_out)


def test_without_trusted_or_any_texts(spark, rows):
    docs = spark.createDataFrame(rows[:5], "doc_id long, text string, good boolean, score double")
    for given in (docs, docs.limit(0)):
        model = fit_quality(given, docs.limit(0))
        assert {r["score"] for r in score_quality(docs, model).collect()} == {0.5}
