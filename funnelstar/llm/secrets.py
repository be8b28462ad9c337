"""Find credentials and tell widely copied examples from those of one owner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelstar.session import materialize

# Pattern, group of the secret itself, and its least length, by kind, in order of listing at one start.
CERTAIN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}+", 0, 32),
}
# Tokens with a known beginning. They count only while few owners have them.
OWNED = {
    "key": (r"(?<![A-Za-z0-9])(?:gh[opsu]_[A-Za-z0-9]{20,}+|sk-[A-Za-z0-9]{20,}+|xox[abp]-[A-Za-z0-9-]{10,}+)", 0, 0),
}
KINDS = [*CERTAIN, *OWNED]
BLOCK = 256  # matches whose spans are listed together


def _matches(text: Column, kind: str) -> Column:
    """Array of (start, rank, stop, secret) of all matches. Starts are sums of the lengths before.

    Adding to an array copies it, so matches are listed block by block and the blocks are joined at the end.
    """
    pattern, group, least = (CERTAIN | OWNED)[kind]
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"),
    )
    row = "array<struct<start:int,rank:int,stop:int,secret:string>>"

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        stop = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), stop.alias("stop"), part["secret"].alias("secret"))
        wanted = F.coalesce(F.length(part["secret"]) >= least, F.lit(False))
        return F.struct(stop.alias("at"), F.when(wanted, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    none = F.array().cast(row)

    def add_block(state: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("out")), add)
        joined = F.transform(F.array(own), lambda o: F.struct(o["at"].alias("at"), F.concat(state["out"], F.array(o["out"])).alias("out")))
        return F.element_at(joined, 1)

    blocks = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)), lambda first: F.slice(parts, first, BLOCK))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{row}>").alias("out"))
    found = F.flatten(F.aggregate(blocks, start, add_block, lambda state: state["out"]))
    return F.when(text.rlike(pattern), found).otherwise(none)


def find_secrets(
    docs: DataFrame, repository: str = "source", owner: str = "source", most_owners: int = 1
) -> DataFrame:
    """Per row of ``docs``: doc_id and ``found``, its secrets by start and kind.

    Each has kind, start and stop (code points), the number of distinct ``repositories`` and ``owners``
    whose documents hold the same secret anywhere in the table, and ``live``: whether at most
    ``most_owners`` do, so that it looks like someone's own and not like a copied example. Certain
    kinds always stay; the other ones only if live. Null texts have none, and rows without an
    owner count as one owner.
    """
    text = F.coalesce("text", F.lit(""))
    every = F.array_sort(F.concat(*[_matches(text, kind) for kind in KINDS]))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), every.alias("spans"),
    )
    rows = materialize(rows, "secrets")
    spans = rows.select("row", "repository", "owner", F.inline("spans")).withColumn("digest", F.sha2("secret", 256)).drop("secret")
    holders = spans.groupBy("digest", "repository", "owner").agg(F.count("*").alias("copies"))
    spread = holders.groupBy("digest").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")
    )
    judged = spans.join(spread, "digest").withColumn("live", F.col("owners") <= most_owners)
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("rank") + 1)
    found = judged.where((F.col("rank") < len(CERTAIN)) | F.col("live")).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", kind.alias("kind"), "stop", "repositories", "owners", "live"))).alias("found")
    )
    none = F.array().cast(found.schema["found"].dataType)
    return rows.select("row", "doc_id").join(found, "row", "left").select("doc_id", F.coalesce("found", none).alias("found"))
