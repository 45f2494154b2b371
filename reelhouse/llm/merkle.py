"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every record.

Records are the leaves of one tree per group (such as a source), ordered by key; the groups' roots
are the leaves of a last tree. Every node is the SHA-256 of its children's digests in hex, up to
``FANOUT`` of them. Only every second level is stored: a stored row holds the digests below one
aligned subtree. A proof needs the levels between as well; they are worked out again from the row's
digests, give their siblings, and are dropped.

All of it is column expressions. A hot group is many subtrees, and no task sees more than
``FANOUT**2`` records of it at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import stored

FANOUT = 16
SUBTREE = FANOUT ** 2

# One step of a proof: the siblings before and after the node on the way up, in hex.
STEP = "struct<left:string,right:string>"


def record_digest(*columns: str) -> Column:
    """SHA-256 of a record: each value as its UTF-8 length, a colon and itself, or ``-`` if null."""
    parts = []
    for name in columns:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
                                F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of a proof."""
    return F.aggregate(proof, digest,
                       lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """All siblings of a proof in one text, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _placed(leaves: DataFrame, order: list[Column]) -> DataFrame:
    """Stored ``leaves`` with ``at``, their place in their tree, and ``n``, the tree's size.

    Rows are sorted over all tasks, so a tree may span many. Places follow from how many rows of
    the tree each earlier task holds.
    """
    rows = stored(leaves.repartitionByRange(F.col("tree").asc_nulls_first(), *order)
                  .sortWithinPartitions(F.col("tree").asc_nulls_first(), *order)
                  .withColumns({"part": F.spark_partition_id(),
                                "row": F.monotonically_increasing_id()}), "merkle-leaves")
    earlier = Window.partitionBy("tree").orderBy("part")
    parts = rows.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"),
                                             F.min("row").alias("first"))
    parts = parts.select(
        F.col("tree").alias("_tree"), F.col("part").alias("_part"),
        (F.sum("rows").over(earlier) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("n"))
    return rows.join(parts, F.col("tree").eqNullSafe(F.col("_tree"))
                     & (F.col("part") == F.col("_part"))) \
        .select("tree", "digest", "entry", (F.col("row") + F.col("shift")).alias("at"), "n")


def _runs(digests: Column) -> Column:
    """The digests one level up: of each run of ``FANOUT``, the last one may be shorter."""
    starts = F.sequence(F.lit(1), F.size(digests), F.lit(FANOUT))
    return F.transform(starts, lambda first: F.sha2(
        F.array_join(F.slice(digests, first, FANOUT), ""), 256))


def _step(digests: Column, at: Column) -> Column:
    """The siblings of the node at position ``at`` (from 0) in its run."""
    place = at % FANOUT
    return F.struct(
        F.array_join(F.slice(digests, (at - place + 1).cast("int"), place.cast("int")), "")
        .alias("left"),
        F.array_join(F.slice(digests, (at + 2).cast("int"),
                             (F.lit(FANOUT - 1) - place).cast("int")), "").alias("right"))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Stored rows of the aligned subtrees over ``nodes``: (tree, block, n, members, above, top).

    ``members`` are the nodes in order, ``above`` the digests one level up and ``top`` the
    subtree's own. A tree of one node has no level above it, one of up to ``FANOUT`` has one.
    """
    members = F.array_sort(F.collect_list(F.struct("at", "digest", "entry")))
    rows = nodes.groupBy("tree", F.floor(F.col("at") / SUBTREE).alias("block")) \
        .agg(F.first("n").alias("n"), members.alias("members")) \
        .withColumn("above", _runs(F.col("members.digest")))
    top = F.when(F.col("n") == 1, F.col("members")[0]["digest"]) \
        .when(F.col("n") <= FANOUT, F.col("above")[0]).otherwise(_runs(F.col("above"))[0])
    return rows.withColumn("top", top).drop("above")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, from the leaves to a level with one row per tree."""
    levels = []
    while True:
        level = stored(_subtrees(leaves), "merkle-level")
        levels.append(level)
        if level.filter("block > 0").isEmpty():
            return levels
        leaves = level.select("tree", F.col("top").alias("digest"), F.lit(None).alias("entry"),
                              F.col("block").alias("at"),
                              F.ceil(F.col("n") / SUBTREE).alias("n"))


def _proofs(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """(tree, entry, digest, proof, and the columns of ``roots``) for each leaf.

    ``roots`` has a row per ``tree`` with ``path``, the proof of the tree's root. Paths are handed
    down level by level, one per subtree; only the last level gives one per leaf.
    """
    kept = [c for c in roots.columns if c not in ("tree", "path")]
    paths = roots.withColumn("block", F.lit(0).cast("long"))
    for level in reversed(levels):
        known = paths.withColumnsRenamed({"tree": "_tree", "block": "_block"})
        rows = level.join(known, F.col("tree").eqNullSafe(F.col("_tree"))
                          & (F.col("block") == F.col("_block"))) \
            .withColumn("digests", F.col("members.digest")) \
            .withColumn("above", _runs(F.col("digests")))

        def steps(member: Column) -> Column:
            at = member["at"] % SUBTREE
            low = _step(F.col("digests"), at)
            high = _step(F.col("above"), F.floor(at / FANOUT))
            none = F.array().cast(f"array<{STEP}>")
            return F.when(F.col("n") == 1, none).when(F.col("n") <= FANOUT, F.array(low)) \
                .otherwise(F.array(low, high))

        members = F.transform("members", lambda m: F.struct(
            m["at"].alias("block"), m["digest"].alias("digest"), m["entry"].alias("entry"),
            steps(m).alias("steps")))
        paths = rows.select("tree", "path", *kept, F.inline(members)) \
            .withColumn("path", F.concat("steps", "path")).drop("steps")
    return paths.drop("block").withColumnRenamed("path", "proof")


def prove_records(records: DataFrame, group: str, key: str, digest: Column,
                  *carried: Column) -> DataFrame:
    """The manifest of ``records`` and a proof for each of them.

    Trees are made per value of ``group`` (null is one, and comes first) over records in ascending
    order of ``key`` (null first); records with equal keys are ordered by their digest, so repeated
    rows may change places without effect. Returns group, key, the ``carried`` columns, leaf (the
    record's digest), subroot (its group's), root (the dataset's) and proof: per level, from the
    leaf to the root, the siblings before and after the node. :func:`fold` leads from a leaf and
    its proof to the root. An empty table gives no rows.
    """
    leaves = records.select(F.col(group).alias("tree"), digest.alias("digest"),
                            F.struct(F.col(key), *carried).alias("entry"))
    # Sorting over tasks samples its input first; the digests are stored so as not to hash twice.
    leaves = stored(leaves, "merkle-digests")
    trees = _levels(_placed(leaves, [F.col(f"entry.{key}").asc_nulls_first(), F.col("digest")]))
    subroots = trees[-1].select(F.lit(0).alias("tree"), F.col("top").alias("digest"),
                                F.struct(F.col("tree").alias("group")).alias("entry"))
    last = _levels(_placed(subroots, [F.col("entry.group").asc_nulls_first()]))
    top = last[-1].select("tree", F.col("top").alias("root"),
                          F.array().cast(f"array<{STEP}>").alias("path"))
    groups = _proofs(last, top).select(F.col("entry.group").alias("tree"), "root",
                                       F.col("digest").alias("subroot"),
                                       F.col("proof").alias("path"))
    return _proofs(trees, groups).select(F.col("tree").alias(group), "entry.*",
                                         F.col("digest").alias("leaf"), "subroot", "root", "proof")
