"""Rule-table conforming of free text to canonical members.

A rule is (rule_set, priority, match_kind, pattern, canonical). ``exact`` rules match when the
pattern equals the trimmed lower-case text, ``contains`` rules when the pattern occurs in the
lower-case text. The matching rule with the lowest priority wins; text matching no rule of its
set (or NULL text) takes the set's default.

Plan: the distinct raw texts of each column are matched against the rule table (a join on
rule_set with the match test as a condition), reduced to one canonical per text, and written once
as a mapping table. Spark knows the size of both tables and chooses the joins: small ones are
broadcast, so that the export is conformed in one pass, and larger ones are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# Defaults for text that matches no rule of its set.
DEFAULTS = {"stage": "unknown", "source": "Unknown", "rep": "Unknown", "project": "Other"}


@dataclass(frozen=True)
class ConformSpec:
    rule_set: str
    source_col: str
    out_col: str

    @property
    def default(self) -> str:
        return DEFAULTS[self.rule_set]


def match_texts(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """(rule_set, raw) -> (rule_set, raw, canonical) for texts some rule matches."""
    t = texts.select(
        "rule_set", "raw", F.lower("raw").alias("_lt"), F.trim(F.lower("raw")).alias("_tlt")
    )
    r = rules.select(
        F.col("rule_set").alias("_rs"), "priority", "match_kind", "pattern", "canonical"
    )
    cond = (t["rule_set"] == r["_rs"]) & (
        ((r["match_kind"] == "exact") & (t["_tlt"] == r["pattern"]))
        | ((r["match_kind"] == "contains") & (F.instr(t["_lt"], r["pattern"]) > 0))
    )
    hits = t.join(r, cond, "inner")
    return hits.groupBy("rule_set", "raw").agg(F.min_by("canonical", "priority").alias("canonical"))


def conform_columns(df: DataFrame, rules: DataFrame, specs: list[ConformSpec]) -> DataFrame:
    """Add one conformed column per spec to ``df``."""
    rules = rules.select("rule_set", "priority", "match_kind", "pattern", "canonical").distinct()
    # One scan: each row yields one (rule_set, raw text) pair per conformed column.
    pairs = F.array(*[F.struct(F.lit(s.rule_set).alias("rule_set"), F.col(s.source_col).alias("raw")) for s in specs])
    texts = df.select(F.explode(pairs).alias("_p")).select("_p.*").where(F.col("raw").isNotNull()).distinct()
    mapping = materialize(match_texts(texts, rules), "conform_map")
    out = df
    for i, s in enumerate(specs):
        m = mapping.where(F.col("rule_set") == s.rule_set).select(
            F.col("raw").alias(f"_raw{i}"), F.col("canonical").alias(f"_can{i}")
        )
        out = out.join(m, out[s.source_col] == m[f"_raw{i}"], "left")
        out = out.withColumn(s.out_col, F.coalesce(F.col(f"_can{i}"), F.lit(s.default))).drop(
            f"_raw{i}", f"_can{i}"
        )
    return out
