"""Label the language of texts, word by word and as a whole."""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelstar.llm.text_map import map_texts
from funnelstar.session import in_few_files, materialize

WORD = re.compile(r"[^\W\d_]+")
# First code points of ranges of letters, and their scripts.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"),
)
_STARTS, _NAMES = [s for s, _ in SCRIPTS], [n for _, n in SCRIPTS]
NOT_LATIN = re.compile("[\u0370-\u1dff\u1f00-\u1fff\u2c00-\U0010ffff]")
LONGEST = 40  # letters of a word; a longer run, as in languages written without spaces, is cut into several
CACHE = 100_000  # words whose scores a task remembers
MOST = 8.0  # a word says no more than this for or against a language its script allows
RESULT = "lang_pred string, score double, spans array<struct<start int, stop int, lang string>>"


def letter_runs(text: str) -> tuple[list[str], list[tuple[int, int]] | None]:
    """The words of a text, each in one script and of at most ``LONGEST`` letters, and where they stand.

    The places are None if the words are just what ``WORD`` finds. Numerals such as ² and ½ are no letters.
    """
    words = WORD.findall(text)
    if max(map(len, words), default=0) <= LONGEST and all(map(str.isalpha, words)) and not NOT_LATIN.search(text):
        return words, None
    places = []
    for found in WORD.finditer(text):
        last, first = None, found.start()
        for at, letter in enumerate(found[0], first):
            kind = script(letter) if letter.isalpha() else None
            if kind != last or at - first == LONGEST:
                if last:
                    places.append((first, at))
                last, first = kind, at
        if last:
            places.append((first, found.end()))
    return [text[a:b] for a, b in places], places


def script(word: str) -> str:
    """Script of a word by the range of its last letter. Marks that all scripts share are rare there."""
    return _NAMES[bisect_right(_STARTS, ord(word[-1])) - 1]


@dataclass
class LanguageModel:
    """Scores of character sequences for each language, and the languages that use a script."""

    languages: list[str]
    grams: dict[str, int]
    scores: np.ndarray  # log-probabilities: a row for each gram, a column for each language; the last row is for others
    scripts: dict[str, list[bool]]
    known: dict[str, int] = field(default_factory=dict)  # words whose scores are remembered, by row of rows
    rows: np.ndarray | None = None

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row for each word: how much less likely it is in each language than in the likeliest one."""
        new = [*{*words}.difference(self.known)]
        if self.rows is None or len(self.known) + len(new) > len(self.rows):
            self.known, new = {}, [*{*words}]
            self.rows = np.empty((max(CACHE, len(new)), len(self.languages)))
        if new:
            first = len(self.known)
            self.known.update(zip(new, range(first, first + len(new))))
            self.rows[first:first + len(new)] = self._scored(new)
        return self.rows[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def _scored(self, words: list[str]) -> np.ndarray:
        find, other = self.grams.get, len(self.grams)
        ids, at = [], []
        for word in words:
            at.append(len(ids))
            ids += [find(gram, other) for gram in _grams(word)]
        made = np.add.reduceat(self.scores[ids], at, axis=0)
        made = np.maximum(made, made.max(axis=1, keepdims=True) - MOST)
        for i, word in enumerate(words):
            allowed = self.scripts.get("latin" if word.isascii() else script(word))
            if allowed is not None and not all(allowed):
                made[i] = np.where(allowed, made[i], made[i].min() - 50)
        return made - made.max(axis=1, keepdims=True)


def _grams(word: str) -> list[str]:
    """Sequences of two and three characters of a word between its ends."""
    word = f"<{word}>"
    return [word[i:i + n] for n in (2, 3) for i in range(max(1, len(word) - n + 1))]


def fit_languages(labelled: DataFrame, per_language: int = 400, most_grams: int = 60_000) -> LanguageModel:
    """Learn from columns text and lang. Rows without either teach nothing.

    About ``per_language`` texts of each language are sampled by a hash of the text. Of the ``most_grams``
    character sequences each language has an equal share, its commonest ones, so the model has the same size
    for any input and no language is crowded out.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], {}, np.zeros((1, 0)), {})
    share = F.create_map(*chain.from_iterable((F.lit(k), F.lit(per_language / n)) for k, n in counts.items()))
    sample = known.where(F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 30)) / (1 << 30) < share[F.col("lang")])

    def count(frames):
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                words = pd.Series(list(chain.from_iterable(letter_runs(t.lower())[0] for t in texts)), dtype=str).value_counts()
                grams: dict[str, int] = {}
                kinds: dict[str, int] = {}
                for word, n in words.items():
                    kinds[script(word)] = kinds.get(script(word), 0) + n
                    for gram in _grams(word):
                        grams[gram] = grams.get(gram, 0) + n
                for kind, found in (("gram", grams), ("script", kinds)):
                    yield pd.DataFrame({"kind": kind, "lang": lang, "what": list(found), "n": list(found.values())})

    found = sample.mapInPandas(count, "kind string, lang string, what string, n long")
    found = materialize(in_few_files(found.groupBy("kind", "lang", "what").agg(F.sum("n").alias("n"))), "character-sequences")
    place = F.row_number().over(Window.partitionBy("kind", "lang").orderBy(F.desc("n"), "what"))
    common = found.withColumn("place", place).where(F.col("place") <= max(1, most_grams // len(languages)))
    rows = found.join(common.select("kind", "what").distinct(), ["kind", "what"]).toPandas()
    table = rows.pivot(index=["kind", "what"], columns="lang", values="n").reindex(columns=languages).fillna(0)
    kinds, names = table.index.get_level_values(0), table.index.get_level_values(1)
    grams, scripts = kinds == "gram", kinds == "script"
    n = table[grams].to_numpy(float)
    n *= n.sum(axis=0).mean() / np.maximum(n.sum(axis=0), 1)  # so that an unseen sequence speaks for no language
    smooth = np.vstack([n, np.zeros(len(languages))]) + 0.5
    used = table[scripts].to_numpy(float)
    return LanguageModel(
        languages, dict(zip(names[grams], range(len(n)))), np.log(smooth / smooth.sum(axis=0)),
        {name: list(row > 0.001 * used.sum(axis=0)) for name, row in zip(names[scripts], used) if row.any()},
    )


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word that maximises total score less ``penalty`` for each switch (Viterbi)."""
    total = scores.sum(axis=0)
    best = int(total.argmax())
    gain = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, best:best + 1], axis=0)])
    if (gain - np.minimum.accumulate(gain, axis=0)).max() <= penalty:
        return np.full(len(scores), best)  # no run of words gains what it costs to leave the best language
    value, back = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        most = max(value)
        top, least = value.index(most), most - penalty
        back.append([i if v >= least else top for i, v in enumerate(value)])
        value = [(v if v >= least else least) + x for v, x in zip(value, row)]
    path = np.empty(len(scores), np.int64)
    state = value.index(max(value))
    for i in range(len(scores) - 1, -1, -1):
        path[i] = state
        state = back[i][state]
    return path


def _spans(text: str, places: list[tuple[int, int]] | None, path: np.ndarray, languages: list[str]) -> list[dict]:
    """Start, stop and language of each run of words."""
    edges = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
    if len(edges) == 2 and not places:
        stop = len(text)
        while not text[stop - 1].isalpha():
            stop -= 1
        return [{"start": WORD.search(text).start(), "stop": stop, "lang": languages[path[0]]}]
    found = places or [m.span() for m in WORD.finditer(text)]
    return [{"start": found[a][0], "stop": found[b - 1][1], "lang": languages[path[a]]} for a, b in zip(edges, edges[1:])]


def label_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 24.0, carry: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Per row of ``docs`` its language, how sure that is, and spans of one language each.

    ``lang_pred`` is the language of most letters, ``und`` for texts that are null or have no letter.
    ``score`` is the share of letters in that language, times its probability against the second best.
    ``spans`` has start and stop (code points of the text) and language of each run of words.
    """

    def label(texts: pa.Array) -> list[pa.Array]:
        names, sure, spans = [], [], []
        for text in texts.to_pylist():
            words, places = letter_runs(text) if text and model.languages else ([], None)
            if not words:
                names.append("und")
                sure.append(0.0)
                spans.append([])
                continue
            scores = model.word_scores([*map(str.lower, words)])
            path = best_path(scores, penalty)
            letters = np.fromiter(map(len, words), float, len(words))
            share = np.bincount(path, letters, len(model.languages)) / letters.sum()
            top = int(share.argmax())
            own = scores[path == top].sum(axis=0)
            gap = own[top] - np.delete(own, top).max() if len(own) > 1 else 50.0
            names.append(model.languages[top])
            sure.append(float(share[top] / (1 + np.exp(-np.clip(gap, -50, 50)))))
            spans.append(_spans(text, places, path, model.languages))
        kind = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("lang", pa.string())])
        return [pa.array(names), pa.array(sure, pa.float64()), pa.array(spans, pa.list_(kind))]

    return map_texts(docs, RESULT, label, list(carry))
