"""A Merkle manifest of a dataset: one digest that stands for all rows, and a short proof for each.

Every row is a leaf. The leaves of one group (here: one language) form a hash tree, and the
groups' roots form one more, whose root stands for the dataset. Two neighbouring nodes give the
node above them; a last node without a neighbour is hashed alone.

Only every eighth level is stored. The levels between are worked out within aligned subtrees
of at most 256 stored nodes: once upwards, for the root, and again for the proofs, which are
put together from the root down. A subtree's inner nodes exist only while its row is handled,
so a task never holds more than one subtree, however many rows a group has.

Null values, empty texts and repeated rows are leaves like any other; equal rows lie beside each
other. A table without rows has no manifest, and the result is empty.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerline.llm.words import stored

#: Levels from one stored level to the next.
STEP = 8
#: What stands left and right of each node on the way from a leaf to a root.
PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(spark: SparkSession, rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``tree`` (a number per group, ascending like the groups), ``size`` (its rows)
    and ``place`` (0, 1, 2 ... within the group).

    Rows are sorted in ranges, and places follow from the number of rows in earlier ranges, so
    no task sorts a whole group.
    """
    in_order = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = stored(spark, in_order.withColumn("_range", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    parts = rows.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_part")).agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    whole = Window.partitionBy("_group")
    parts = parts.withColumns({
        "tree": F.min("_first").over(whole),
        "size": F.sum("_rows").over(whole),
        "_before": F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows") - F.col("_first"),
    })
    found = rows.join(parts, (F.col("_range") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
    return found.withColumn("place", F.col("_at") + F.col("_before")).select(*rows.drop("_range", "_at").columns, "tree", "size", "place")


def _level_above(nodes: Column) -> Column:
    pairs = F.sequence(F.lit(0), ((F.size(nodes) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda k: F.sha2(F.concat(F.get(nodes, 2 * k), F.coalesce(F.get(nodes, 2 * k + 1), F.lit(""))), 256))


def _beside(nodes: Column, at: Column) -> Column:
    left = F.when(at % 2 == 1, F.get(nodes, at - 1)).otherwise("")
    right = F.when(at % 2 == 0, F.coalesce(F.get(nodes, at + 1), F.lit(""))).otherwise("")
    return F.struct(left.alias("left"), right.alias("right"))


def _subtrees(level: DataFrame, *kept: str) -> DataFrame:
    """Aligned subtrees of a stored level, one row each: ``members`` are its stored nodes, ``levels``
    all nodes from these up to its root."""
    members = F.array_sort(F.collect_list(F.struct("place", "node", *kept)))
    rows = level.groupBy("tree", F.shiftright("place", STEP).alias("place")).agg(F.max("height").alias("height"), members.alias("members"))
    steps = F.slice(F.array(*map(F.lit, range(STEP))), F.lit(1), F.least("height", F.lit(STEP)))
    upwards = F.aggregate(steps, F.array("members.node"), lambda levels, _: F.concat(levels, F.array(_level_above(F.element_at(levels, -1)))))
    return rows.withColumn("levels", upwards)


class HashTrees(NamedTuple):
    """Stored levels of some trees, leaves first: ``tree``, ``place``, ``node``, and ``height``, the
    levels still above the node. The last level holds every tree's root."""

    levels: list[DataFrame]

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1].select("tree", "node")


def build_trees(spark: SparkSession, leaves: DataFrame) -> HashTrees:
    """The trees over ``leaves`` (``tree``, ``size``, ``place``, ``node`` and columns to keep)."""
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    levels = [stored(spark, leaves.withColumn("height", height).drop("size"), "manifest-leaves")]
    for _ in range(0, levels[0].agg(F.max("height")).first()[0] or 0, STEP):
        top = F.get(F.element_at("levels", -1), F.lit(0))
        above = _subtrees(levels[-1]).select("tree", "place", top.alias("node"), F.greatest(F.col("height") - STEP, F.lit(0)).alias("height"))
        levels.append(stored(spark, above, "manifest-level"))
    return HashTrees(levels)


def leaf_proofs(spark: SparkSession, trees: HashTrees, roots: DataFrame, *kept: str) -> DataFrame:
    """Every leaf (``node`` and its columns ``kept``) with ``proof``.

    ``roots`` gives each ``tree`` the ``proof`` of its own root, to which the leaf's is joined, and
    columns to pass down to the leaves.
    """
    passed = [c for c in roots.columns if c not in ("tree", "proof")]
    above = roots.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(trees.levels):
        leaves = level is trees.levels[0]
        names = ["place", "node", *(kept if leaves else ())]

        def with_proof(member: Column) -> Column:
            way = F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), lambda nodes, k: _beside(nodes, F.call_function("shiftright", (member.place % (1 << STEP)).cast("int"), k)))
            return F.struct(*(member[c].alias(c) for c in names), F.concat(way, F.col("proof")).alias("proof"))

        joined = _subtrees(level, *names[2:]).join(above, ["tree", "place"])
        found = joined.select("tree", *passed, F.inline(F.transform("members", with_proof)))
        above = found if leaves else stored(spark, found.drop("node"), "manifest-proofs")
    return above


def folded(node: Column, proof: Column) -> Column:
    """The root to which a leaf and its proof lead."""
    return F.aggregate(proof, node, lambda below, beside: F.sha2(F.concat(beside.left, below, beside.right), 256))


def dataset_proofs(spark: SparkSession, leaves: DataFrame, group: str, *order: str) -> DataFrame:
    """``leaves`` (column ``node``) with ``subroot`` (of the group), ``root`` (of all) and ``proof``.

    Within a group, leaves are ordered by ``order``, then by their digest.
    """
    groups = build_trees(spark, numbered(spark, leaves, group, *order, "node"))
    roots = groups.roots.select(F.col("tree").alias("group_tree"), "node", F.lit(0).alias("all"))
    dataset = build_trees(spark, numbered(spark, roots, "all", "group_tree"))
    top = dataset.roots.select("tree", F.col("node").alias("root"), F.array().cast(PROOF).alias("proof"))
    subroots = leaf_proofs(spark, dataset, top, "group_tree")
    subroots = subroots.select(F.col("group_tree").alias("tree"), F.col("node").alias("subroot"), "root", "proof")
    return leaf_proofs(spark, groups, subroots, *(c for c in leaves.columns if c != "node")).drop("tree", "place")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and a trial of every proof.

    One document in seven is tried as if ``n_chars`` had grown by one since the manifest was
    made: its proof must then lead to another root, while all others lead to the stored one.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    def digest(n_chars: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("node"), F.when(changed, digest(F.col("n_chars") + 1)).alias("changed"))
    proofs = dataset_proofs(spark, stored(spark, leaves, "manifest-rows"), "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda beside: F.concat(beside.left, beside.right)), "")
    tried = proofs.withColumn("folded_root", folded(F.coalesce("changed", "node"), F.col("proof")))
    return tried.select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
