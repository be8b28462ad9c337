"""Find and cut passages of benchmark items in training documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from funnelstar.llm.suffix_automaton import WindowAutomaton
from funnelstar.llm.text_map import map_texts
from funnelstar.llm.word_arrays import byte_class, words
from funnelstar.session import materialize

IS_WORD = byte_class(only=bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
CHUNK_BYTES = 16 << 20  # benchmark text in one automaton
RESULT = "n_words long, hits array<int>, items array<string>"


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, width: int = 13, coverage: int = 20, longest: int | None = None,
    carry: tuple[str, ...] = ("doc_id",), cut: bool = False, chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Per row of ``docs`` its overlap with the items, as columns after ``carry``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A window is
    ``width`` consecutive words of an item, or a whole shorter item.

    * ``n_words``, ``n_hit``: words of the document, and those inside any occurrence of a window
    * ``hits``: merged spans of such words as start, end, start, end ... in words
    * ``items``: ids of the items with an occurring window, as sorted strings
    * ``contaminated``: n_hit > 0 and ``coverage`` * n_hit >= n_words
    * with ``cut``, ``text``: the text without spans of over ``longest`` words, if that is given, and
      without any span if the document is contaminated

    A null text has no words. Items without words match nothing; items without an id are matched but
    not named. The benchmark is taken in chunks of about ``chunk_bytes``, an automaton each. What one finds
    is stored before the next is built, so that what is sent to tasks has that bound at any size.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, -(-size // chunk_bytes))
    columns = list(dict.fromkeys([*carry, *(["text"] if cut or chunks > 1 else [])]))
    for chunk in range(chunks):
        if chunk:
            docs = materialize(docs, "benchmark-overlap")
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(chunks)) == chunk).select(F.col("item_id").cast("string"), "text")
        match = _matcher(part.collect(), width)
        if not chunk:
            docs = map_texts(docs, RESULT, match, columns)
            continue
        # Texts and ids come along; earlier spans are merged with the new ones.
        docs = map_texts(docs, RESULT.replace("hits", "more_hits").replace("items", "more_items"), match, [*columns, "hits", "items"])
        docs = docs.withColumns({
            "hits": _merged(F.col("hits"), F.col("more_hits")),
            "items": F.array_sort(F.array_union("items", "more_items")),
        }).drop("more_hits", "more_items")
    n_hit = F.expr("aggregate(hits, 0L, (n, x) -> x - n)")  # ends less starts, as the signs alternate
    docs = docs.withColumn("n_hit", n_hit)
    docs = docs.withColumn("contaminated", F.expr(f"n_hit > 0 and {coverage} * n_hit >= n_words"))
    if cut:
        docs = docs.withColumn("text", _cut(longest)("text", "hits", "contaminated"))
    return docs if cut or "text" in carry else docs.drop("text")


def _matcher(items: list, width: int):
    column = pa.array([row.text for row in items], pa.string())
    parts = [part.hashes[low:high] for part in words(column, IS_WORD) for low, high in zip(part.first[:-1], part.first[1:])]
    vocabulary = np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)
    automaton = WindowAutomaton(
        ((row.item_id, np.searchsorted(vocabulary, own).astype(np.int32)) for row, own in zip(items, parts)), width
    )

    def match(texts: pa.Array) -> list[pa.Array]:
        counts, hits, names = [], [], []
        for part in words(texts, IS_WORD):
            at = np.searchsorted(vocabulary, part.hashes)
            at[at == len(vocabulary)] = 0
            known = vocabulary[at] == part.hashes if len(vocabulary) else np.zeros(len(at), bool)
            for low, high in zip(part.first[:-1].tolist(), part.first[1:].tolist()):
                spans, found = _document(automaton, at[low:high], known[low:high])
                counts.append(high - low)
                hits.append(spans)
                names.append(sorted(x for x in found if x is not None))
        return [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string()))]

    return match


def _document(automaton: WindowAutomaton, symbols: np.ndarray, known: np.ndarray) -> tuple[list[int], set]:
    """Only runs of known words that are long enough for a window pass through the automaton."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], known.view(np.int8), [0]])))
    out: list[int] = []
    found: set = set()
    for start, end in edges.reshape(-1, 2)[(edges[1::2] - edges[::2]) >= max(1, automaton.shortest)].tolist():
        spans, names = automaton.occurrences(symbols[start:end].tolist())
        out += [start + x for span in spans for x in span]
        found |= names
    return out, found


@F.udf(ArrayType(IntegerType()), useArrow=True)
def _merged(a, b):
    out: list[int] = []
    for start, end in sorted([*zip(a[::2], a[1::2]), *zip(b[::2], b[1::2])]):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [int(start), int(end)]
    return out


def _cut(longest: int | None):
    @F.pandas_udf(StringType())
    def cut(text, hits, contaminated):
        return text.combine(hits.combine(contaminated, lambda h, c: (h, c)), lambda t, h: _without(t, *h, longest))

    return cut


def _without(text: str | None, hits: np.ndarray, contaminated: bool, longest: int | None) -> str | None:
    spans = [(s, e) for s, e in zip(hits[::2], hits[1::2]) if contaminated or (longest is not None and e - s > longest)]
    if not spans:
        return text
    part = next(words(pa.array([text]), IS_WORD))
    raw, out, last = text.encode(), [], 0
    for start, end in spans:
        out.append(raw[last:part.starts[start]])
        last = part.ends[end - 1]
    return b"".join([*out, raw[last:]]).decode()
