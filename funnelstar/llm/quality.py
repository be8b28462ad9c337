"""Quality of texts, learned from trusted good ones and unlabelled ones alone."""

from __future__ import annotations

from dataclasses import dataclass
from math import log1p
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelstar.llm.text_map import map_texts
from funnelstar.session import materialize

# Kinds of bytes in UTF-8; all others, such as those of letters with accents, count as small letters.
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\n", ".,;:?'\"-()", "!", "#$%&*+/<=>@[\\]^_`{|}~")
_KIND = np.zeros(256, np.int64)
for _number, _characters in enumerate(KINDS, 1):
    _KIND[list(_characters.encode())] = _number
SHARES = 11
FEATURES = 2 * SHARES + 2
STEPS = np.array([1.0, 0.5, 0.25, 0.1, 0.03, 0.01, 0.0])  # of a Newton step, tried together in one pass
BINS = 1000  # of scores, when the prior is estimated


def text_features(text: str) -> list[float]:
    """Shares of kinds of characters, of words and lines that repeat, mean lengths; their roots; the length; 1."""
    data = text.encode()
    kinds = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=7)[1:] / max(1, len(data))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    shares = [
        *kinds.tolist(),
        1 - len({*words}) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len({*lines}) / len(lines),
        min(1.0, len(data) / n / 50),
        min(1.0, len(words) / len(lines) / 200),
    ]
    return [*shares, *(share**0.5 for share in shares), log1p(len(data)) / 20, 1.0]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the share of good texts among the unlabelled ones."""

    weights: np.ndarray
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(features @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _loss(margin: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, -margin)


def _totals(table: DataFrame, compute, size: int) -> np.ndarray:
    """Sum over all rows of the ``size`` numbers that ``compute`` makes from features and whether they are trusted."""

    def add(batches):
        total = np.zeros(size)
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().astype(float).reshape(batch.num_rows, FEATURES)
            total += compute(x, batch.column("trusted").to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["i", "value"])

    rows = table.mapInArrow(add, "i long, value double").groupBy("i").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(rows)])


def _risk(sums: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Risk of trusted texts as good ones, and that of bad texts: of all texts as bad, less the good ones' part."""
    as_good, as_bad, all_bad = sums
    return prior * as_good, all_bad - prior * as_bad


def _minimised(table: DataFrame, n: int, trusted: int, prior: float, start: np.ndarray, ridge: float, passes: int) -> np.ndarray:
    """Weights that minimise the non-negative risk, by Newton steps; each takes two passes over the table."""
    weights = start
    for _ in range(passes):

        def slopes(x, good, weights=weights):
            p = _sigmoid(x @ weights)
            return np.concatenate([
                x[good].sum(axis=0), (p[good] @ x[good]), p @ x, ((p * (1 - p))[:, None] * x).T.dot(x).ravel(),
                [_loss(-x[good] @ weights).sum(), _loss(-x @ weights).sum()],
            ])

        sums = _totals(table, slopes, 3 * FEATURES + FEATURES**2 + 2)
        ones, good, every = sums[: 3 * FEATURES].reshape(3, FEATURES) / [[trusted], [trusted], [n]]
        bent = sums[3 * FEATURES:-2].reshape(FEATURES, FEATURES) / n
        bad_part = sums[-1] / n - prior * sums[-2] / trusted
        slope = prior * (good - ones) + ridge * weights
        if bad_part > 0:  # else it is cut off at 0, and only the trusted texts count
            slope = slope + every - prior * good
        step = np.linalg.solve(bent + ridge * np.eye(FEATURES), slope)
        tried = weights - STEPS[:, None] * step

        def losses(x, good, tried=tried):
            margins = x @ tried.T
            return np.concatenate([_loss(margins[good]).sum(axis=0), _loss(-margins[good]).sum(axis=0), _loss(-margins).sum(axis=0)])

        sums = _totals(table, losses, 3 * len(STEPS)).reshape(3, -1) / [[trusted], [trusted], [n]]
        good_part, bad_part = _risk(sums, prior)
        total = good_part + np.maximum(0, bad_part) + ridge / 2 * (tried**2).sum(axis=1)
        best = int(total.argmin())
        weights = tried[best]
        if total[-1] - total[best] < 1e-5:
            break
    return weights


def _estimated_prior(table: DataFrame, n: int, trusted: int, weights: np.ndarray) -> float:
    """Share of good texts among all.

    Above any score there are at least as many texts as the good ones among them, of which the trusted tell
    the share. The bound is tightest where hardly any bad text scores as high; margins for chance keep
    small groups from deciding.
    """

    def count(x, good):
        bins = np.minimum((_sigmoid(x @ weights) * BINS).astype(int), BINS - 1)
        return np.concatenate([np.bincount(bins[good], minlength=BINS), np.bincount(bins, minlength=BINS)])

    good, every = _totals(table, count, 2 * BINS).reshape(2, BINS)[:, ::-1].cumsum(axis=1) / [[trusted], [n]]
    chance = n**-0.5 + trusted**-0.5
    some = good > 0
    bound = (every[some] + chance) / good[some]
    at = int(bound.argmin())
    return float(np.clip(every[some][at] / good[some][at], 0.01, 0.99))


def fit_quality(
    texts: DataFrame, trusted: DataFrame, key: str = "doc_id", prior: float | None = None, ridge: float = 0.3, passes: int = 12
) -> QualityModel:
    """Learn from all ``texts``; those whose ``key`` stands in ``trusted`` are known to be good.

    Positive-unlabelled learning: the risk of bad texts is that of all texts taken as bad, less that of the
    good ones among them, for which the trusted stand in. It is never let below 0, which would only reward
    overfitting. ``prior``, the share of good texts among all, is estimated if not given. All texts count,
    null ones as empty; the driver gets sums of fixed size. ``ridge`` over the number of texts is the
    penalty on large weights. Without trusted texts every score is 0.5.
    """
    known = trusted.where(F.col(key).isNotNull()).select(key).distinct().withColumn("trusted", F.lit(True))

    def features(column: pa.Array) -> list[pa.Array]:
        made = np.array([text_features(text or "") for text in column.to_pylist()], np.float32)
        ends = pa.array(np.arange(0, made.size + 1, FEATURES), pa.int32())
        return [pa.ListArray.from_arrays(ends, pa.array(made.ravel()))]

    found = map_texts(texts, "features array<float>", features, [key]).join(known, key, "left")  # the texts stay where they are
    table = materialize(found.select("features", F.coalesce("trusted", F.lit(False)).alias("trusted")), "text-features")
    n, good = table.agg(F.count("*"), F.count_if("trusted")).first()
    weights, ridge = np.zeros(FEATURES), ridge / max(1, n)
    if not good:
        return QualityModel(weights, prior or 0.5)
    if prior is None:
        weights = _minimised(table, n, good, 0.5, weights, ridge, 4)
        prior = _estimated_prior(table, n, good, weights)
    return QualityModel(_minimised(table, n, good, prior, weights, ridge, passes), prior)


def score_quality(docs: DataFrame, model: QualityModel, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``carry`` and ``score``, from 0 to 1, of every row's text; the higher, the likelier it is good.

    Null texts count as empty. A carried column called ``score`` is replaced.
    """

    def score(column: pa.Array) -> list[pa.Array]:
        return [pa.array(model.scores(np.array([text_features(text or "") for text in column.to_pylist()]).reshape(-1, FEATURES)))]

    return map_texts(docs, "score double", score, list(carry))
