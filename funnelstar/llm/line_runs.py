"""Drop lines that many documents repeat, by levelled sorted runs of line hashes."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from funnelstar.llm.text_map import map_texts
from funnelstar.session import fresh_folder, in_few_files, materialize

NO_ID = -(2**63)  # stands for a missing doc_id, below all others


class LineRuns:
    """How many documents hold each line, and the largest of them, in sorted runs of stored rows.

    Documents come in batches, those of larger ids first. A line that ``min_docs`` documents hold is
    settled: its largest document is known and more of them change nothing. So a batch is anti-joined
    with the settled lines, and only what is left becomes a run of its own. When a level has ``fanout``
    runs, they are merged into one of the next level.
    """

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 3):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.levels: list[list[str]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Take a batch of (line, doc_id) whose documents are in no earlier batch."""
        most = lines.count()
        if any(self.levels):
            lines = lines.join(self.settled().select("line").hint("merge"), "line", "left_anti")
        self._store(lines.groupBy("line").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("last")), most, 0)

    def settled(self) -> DataFrame:
        """(line, n, last) of the lines that enough documents hold."""
        return self._merged([path for level in self.levels for path in level]).where(F.col("n") >= self.min_docs)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths).groupBy("line").agg(F.sum("n").alias("n"), F.max("last").alias("last"))

    def _store(self, rows: DataFrame, most: int, level: int) -> None:
        """Write a run of ``most`` rows or fewer."""
        path = fresh_folder(self.spark, f"line-run-{level}")
        in_few_files(rows, most).sortWithinPartitions("line").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            paths, self.levels[level] = self.levels[level], []
            self._store(self._merged(paths), self.spark.read.parquet(*paths).count(), level + 1)


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 5, min_length: int = 40, batches: int = 3, batch_lines: int = 2_000_000_000, fanout: int = 3
) -> DataFrame:
    """All columns of ``docs``, where ``text`` has lost repeated lines, with ``n_lines`` and ``n_dropped``.

    Lines are compared without white space at both ends and with A-Z in lower case. A line of at least
    ``min_length`` characters that ``min_docs`` documents hold stays only in the one of largest doc_id.
    Null and empty texts are one empty line and become empty texts. A row without doc_id counts as one
    document below all others; rows that repeat a doc_id are one document and keep the same lines.
    Long lines come in ``batches``, or in more if one had over ``batch_lines``; of each level, ``fanout`` runs are merged.
    """
    lines = materialize(_long_lines(docs, min_length), "long-lines")
    batches = max(batches, lines.count() // batch_lines)
    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts), reverse=True), None]
    runs = LineRuns(docs.sparkSession, min_docs, fanout)
    for above, below in zip(edges, edges[1:]):
        batch = lines
        batch = batch if above is None else batch.where(F.col("doc_id") <= above)
        batch = batch if below is None else batch.where(F.col("doc_id") > below)
        runs.add(batch)
    dropped = (
        lines.join(runs.settled(), "line").where("doc_id <> last")
        .groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places"))
    )
    keyed = docs.withColumns({
        "text": F.coalesce("text", F.lit("")), "doc key": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
    })
    keyed = keyed.withColumn("text key", F.xxhash64("text"))
    dropped = dropped.select(F.col("doc_id").alias("doc key"), F.col("text_key").alias("text key"), F.col("places").alias("gone lines"))
    joined = keyed.join(dropped, ["doc key", "text key"], "left")
    return joined.withColumns({
        "n_lines": F.expr(r"length(text) - length(replace(text, '\n', '')) + 1L"),
        "n_dropped": F.coalesce(F.size("gone lines"), F.lit(0)).cast("long"),
        "text": F.coalesce(_without(F.expr("if(`gone lines` is null, null, text)"), F.col("gone lines")), F.col("text")),
    }).select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")


def _long_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """(doc_id, text_key, place, line): place and hash of each line that is long enough."""

    def split(texts: pa.Array) -> list[pa.Array]:
        out = []
        for text in texts.to_pylist():
            own = []
            for place, line in enumerate((text or "").encode().split(b"\n")):
                key = line.strip().lower()  # of bytes: ASCII white space and letters only
                if len(key) >= min_length and len(key.decode()) >= min_length:
                    own.append((place, xxhash.xxh3_128_digest(key)))
            out.append(own)
        return [pa.array(out, pa.list_(pa.struct([("place", pa.int32()), ("line", pa.binary())])))]

    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text",
    )
    found = map_texts(rows, "lines array<struct<place int, line binary>>", split, ["doc_id", "text_key"])
    return found.select("doc_id", "text_key", F.inline("lines"))


@F.pandas_udf(StringType())
def _without(texts, places):
    def cut(text: str | None, gone) -> str | None:
        if text is None:
            return None
        gone = set(gone.tolist())
        return "\n".join(line for place, line in enumerate(text.split("\n")) if place not in gone)

    return texts.combine(places, cut)
