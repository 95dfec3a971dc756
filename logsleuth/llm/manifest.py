"""Merkle manifest of a data set: one tree per group of rows, and a tree over their roots.

Sixteen consecutive nodes have one parent.  Of every tree only each third level is written; a span of
4,096 neighbours on such a level and the levels between it and its root on the next one take about 300 KB,
so they are computed again when proofs are asked for, and dropped after use.

A proof lists, level by level up to the root, a node's place among its siblings and their digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsleuth.llm.near_copies import stored

#: Nodes that share a parent, levels between two written ones, and nodes that one root on the next written level covers.
FANOUT, LEVELS = 16, 3
SPAN = FANOUT**LEVELS
DIGEST = 64


@dataclass(frozen=True)
class Manifest:
    """The written levels, leaves first, of the trees of all groups and of the tree over their roots."""

    groups: list[DataFrame]
    top: list[DataFrame]
    root: str | None


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values of a row, each with its length in front, so that no two rows read alike; ``-`` is a null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` in its ``tree`` and the tree's ``total``, without a task that sees a whole tree."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("_row", F.monotonically_increasing_id()), "manifest-order")  # fixes the order
    ranged = ranged.withColumn("_part", F.shiftright("_row", 33))
    parts = ranged.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    tree = Window.partitionBy("tree")
    before = F.sum("_size").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(parts.select("tree", "_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_size").over(tree).alias("total")), "manifest-parts")
    joined = ranged.join(parts, ["tree", "_part"])
    return joined.withColumn("position", F.col("_before") + F.col("_row") - F.col("_first")).drop("_row", "_part", "_first", "_before")


def _digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def levels_above(digests: list[str], total: int) -> list[list[str]]:
    """A span of a written level and all levels over it, up to the next written one or the root.

    ``total`` counts the nodes of the whole tree on the written level.
    """
    levels = [digests]
    for _ in range(LEVELS):
        if total == 1:
            break
        levels.append([_digest(levels[-1][i : i + FANOUT]) for i in range(0, len(levels[-1]), FANOUT)])
        total = -(-total // FANOUT)
    return levels


def _next_written(nodes: DataFrame) -> DataFrame:
    """The next level to write: one node for every span of this one."""

    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        total = table["total"][0].as_py()
        (root,) = levels_above(table["digest"].to_pylist(), total)[-1]
        return pa.table({"tree": table["tree"][:1], "position": table["span"][:1], "digest": [root], "total": [-(-total // SPAN)]})

    spans = nodes.select("tree", "position", "digest", "total", F.floor(F.col("position") / SPAN).alias("span"))
    return spans.groupBy("tree", "span").applyInArrow(climb, "tree string, position long, digest string, total long")


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The written levels of all trees, each tree having a single node on the last."""
    levels = [stored(leaves, "manifest-level")]
    while len(levels) == 1 or levels[-1].where("total > 1").limit(1).count():
        levels.append(stored(_next_written(levels[-1]), "manifest-level"))
    return levels


def build_manifest(docs: DataFrame, leaf: Column, group: str = "source", key: str = "doc_id", carried: tuple[str, ...] = ()) -> Manifest:
    """Write the trees of all rows, one tree for each value of ``group`` with its leaves by ascending ``key``.

    ``leaf`` is the digest of a row (see :func:`row_digest`).  Group roots are ordered by group, null first,
    then by UTF-8 bytes.  Null keys come first, and rows with the same key are ordered by their digests, so
    repeated rows each get a leaf.  ``carried`` columns stay with the leaves.  An empty table has no root.
    """
    # A null group sorts before the empty one and never equals it.
    tree = F.when(F.col(group).isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.col(group).cast("string")))
    extra = [F.col(name).alias(f"_c{i}") for i, name in enumerate(carried)]
    leaves = stored(docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"), *extra), "manifest-leaves")
    groups = _grown(_numbered(leaves, ["key", "digest"]))
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    top = _grown(_numbered(roots, ["key"]))
    root = top[-1].first()
    return Manifest(groups, top, root["digest"] if root else None)


def _proved(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The proofs of a written level's nodes, given those of the next one; the levels between are made anew here."""
    kept = [c for c in nodes.columns if c not in ("position", "total")]
    spans = nodes.withColumn("span", F.floor(F.col("position") / SPAN))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema if f.name in kept)

    def extract(below: pa.Table, root: pa.Table) -> pa.Table:
        below = below.sort_by("position")
        levels = levels_above(below["digest"].to_pylist(), below["total"][0].as_py())
        (on,) = root.to_pylist()
        # The siblings of each node, once for all leaves below it.
        siblings = [["".join(level[i - i % FANOUT : i] + level[i + 1 : i - i % FANOUT + FANOUT]) for i in range(len(level))] for level in levels[:-1]]
        own = range(len(below))
        places = [[i // FANOUT**up % FANOUT for up in range(len(siblings))] + on["places"] for i in own]
        nearby = [[level[i // FANOUT**up] for up, level in enumerate(siblings)] + on["siblings"] for i in own]
        table = below.select(["position", *kept]).append_column("subroot", pa.array([on["subroot"]] * len(below), pa.string()))
        return table.append_column("places", pa.array(places, pa.list_(pa.int32()))).append_column("siblings", pa.array(nearby, pa.list_(pa.string())))

    below, above = spans.groupBy("tree", "span"), above.select("tree", "position", "subroot", "places", "siblings").groupBy("tree", "position")
    return below.cogroup(above).applyInArrow(extract, f"position long, {schema}, subroot string, places array<int>, siblings array<string>")


def _proofs_down(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    for nodes in reversed(levels[:-1]):
        roots = _proved(nodes, roots)
    return roots


def proofs(manifest: Manifest, key: str = "doc_id", carried: tuple[str, ...] = ()) -> DataFrame:
    """The proof of every row of the manifest.

    Returns ``key``, ``leaf``, ``subroot`` (root of the row's group), ``places`` and ``siblings`` (from the leaf's
    level up; the siblings of a level as one string), and the ``carried`` columns of the manifest under their names.
    """
    nothing = (F.lit(None).cast("string").alias("subroot"), F.array().cast("array<int>").alias("places"), F.array().cast("array<string>").alias("siblings"))
    top = _proofs_down(manifest.top, manifest.top[-1].select("tree", "position", *nothing))
    # The leaves of the top tree are the roots of the groups.
    roots = top.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "places", "siblings")
    return _proofs_down(manifest.groups, roots).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "places", "siblings", *[F.col(f"_c{i}").alias(name) for i, name in enumerate(carried)]
    )


def folded(leaf: Column, places: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""

    def parent(node: Column, step: Column) -> Column:
        before = step["places"] * DIGEST
        return F.sha2(F.concat(F.substr(step["siblings"], F.lit(1), before), node, F.substr(step["siblings"], before + 1)), 256)

    return F.aggregate(F.arrays_zip(places.alias("places"), siblings.alias("siblings")), leaf, parent)


def checked_copies(docs: DataFrame, columns: tuple[str, ...], received: dict[str, str], group: str = "source", key: str = "doc_id") -> DataFrame:
    """Check copies of rows, as they were received, against a manifest of the rows themselves.

    ``columns`` make up a row's leaf, in that order; ``received`` maps a column to the one that holds its received
    value.  Returns ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of all siblings of the
    proof), ``folded_root`` (root that follows from the received row) and ``verified`` (whether it is the root).
    An empty table gives an empty result; rows are treated as in :func:`build_manifest`.
    """
    copies = docs.withColumn("_received", row_digest(*[F.col(received.get(c, c)) for c in columns]))
    manifest = build_manifest(copies, row_digest(*map(F.col, columns)), group, key, carried=("_received",))
    root = F.lit(manifest.root).cast("string")
    rows = proofs(manifest, key, carried=("_received",))
    rows = rows.withColumn("folded_root", folded(F.col("_received"), F.col("places"), F.col("siblings")))
    return rows.select(
        key, "leaf", "subroot", root.alias("root"), F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == root).alias("verified"),
    )
