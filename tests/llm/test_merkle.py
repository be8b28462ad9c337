"""Manifests against a plain recursive version."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from funnelstar.llm.merkle import folded, merkle_manifest, row_digest

ROWS = "doc_id long, source string, lang string, n_chars int, text string, tree string, place string, digest string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root, and for each node the joined digests before and after it on every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
    root, above = tree([digest("".join(run)) for run in runs])
    return root, [[("".join(run[:i]), "".join(run[i + 1:])), *rest] for run, rest in zip(runs, above) for i in range(len(run))]


def expected(rows):
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, digest("".join(map(text, row[:5])))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = [tree([leaf for *_, leaf in sorted(groups[name])]) for name in names]
    root, above = tree([subroot for subroot, _ in built])
    return sorted(
        (key if some else -1, leaf, subroot, root, proof + rest)
        for name, (subroot, proofs), rest in zip(names, built, above)
        for (some, key, leaf), proof in zip(sorted(groups[name]), proofs)
    )


def test_manifest_of_groups_of_all_sizes(spark):
    """One group has most rows and 4 levels, one 257 rows, twenty a single one; texts and groups may be null."""
    sizes = {"big": 4400, "näher": 257, None: 17, "": 16, "a": 2} | {f"s{i}": 1 for i in range(20)}
    rows, at = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            at += 1
            rows.append((at * 7919 % 100_003, source, None if at % 3 else "en", at, None if at % 5 == 0 else f"é{at}" * (at % 4), "x", "y", "z"))
    rows += [rows[5], (None, "a", None, None, None, None, None, None)]
    found = merkle_manifest(spark.createDataFrame(rows, ROWS)).withColumn("back", folded(F.col("leaf"), F.col("proof"))).collect()
    assert all(row["back"] == row["root"] for row in found)
    got = sorted((-1 if r[0] is None else r[0], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in found)
    assert got == expected(rows)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = spark.createDataFrame([(i, "s", "en", 1, "Text") for i in range(20)], ROWS.rsplit(", ", 3)[0])
    changed = row_digest(*[F.col(c) for c in rows.columns[:-1]], F.lower("text"))
    found = merkle_manifest(rows.withColumn("changed", changed), carry=("changed",))
    assert found.where(folded(F.col("changed"), F.col("proof")) == F.col("root")).count() == 0


@pytest.mark.parametrize("n", [0, 1])
def test_manifest_of_hardly_any_rows(spark, n):
    found = merkle_manifest(spark.createDataFrame([(1, "s", None, None, "t", None, None, None)][:n], ROWS)).collect()
    assert len(found) == n and all(r["leaf"] == r["subroot"] == r["root"] and r["proof"] == [] for r in found)
