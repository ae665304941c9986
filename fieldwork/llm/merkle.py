"""Merkle trees over a table's rows, with a proof for every row.

Every group of rows has a tree, and the groups' roots are the leaves of one more
tree, whose root stands for the whole table. A node is the hash of up to
``FANOUT`` nodes. Proofs are found by pointer jumping: each node holds the
siblings on its way to an ancestor. Joining that table with itself doubles the
distance and puts the siblings together, until every node has reached the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.ordering import number_rows
from fieldwork.runtime import new_output_dir

FANOUT = 16
# the tree of the groups' roots; names of groups begin with a sign, null ones with a smaller one
TOP = ""
STEPS = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """Hash of a row: every value with its length in bytes before it, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings on every level."""
    return F.aggregate(siblings, leaf, lambda own, s: F.sha2(F.concat(s["left"], own, s["right"]), 256))


def proof_digest(siblings: Column) -> Column:
    """One hash of all siblings, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _node(tree: Column, level: int, place: Column) -> Column:
    return F.struct(tree.alias("tree"), F.lit(level).alias("level"), place.cast("long").alias("place"))


def _grow(leaves: DataFrame, folder: str) -> tuple[DataFrame, list[DataFrame]]:
    """The roots (tree, level, digest), and the parents of each level from the first, written to ``folder``.

    ``leaves`` has tree, place, group_size and digest. A parent has the digests
    of its children, at most ``FANOUT``, so no group of rows is large.
    """
    nodes, roots, levels = leaves, None, []
    while True:
        tops = nodes.where("group_size = 1").select("tree", F.lit(len(levels)).alias("level"), "digest")
        roots = tops if roots is None else roots.unionByName(tops)
        grouped = nodes.where("group_size > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("parent")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("children"),
            F.ceil(F.first("group_size") / FANOUT).alias("group_size"))
        members = F.transform("children", lambda c: c["digest"])
        path = f"{folder}/{len(levels) + 1}"
        grouped.select("tree", F.col("parent").alias("place"), "group_size", members.alias("members"), F.sha2(
            F.array_join(members, ""), 256).alias("digest")).write.parquet(path)
        nodes = leaves.sparkSession.read.parquet(path)
        levels.append(nodes)
        if nodes.isEmpty():
            return roots, levels


def _siblings(members: Column, at: Column) -> Column:
    """What stands left and right of child number ``at``."""
    return F.struct(F.array_join(F.slice(members, F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice(members, at + 2, F.lit(FANOUT)), "").alias("right"))


def _links(parents: DataFrame, level: int) -> DataFrame:
    """node, up and siblings of the children of ``parents``, which are on ``level``."""
    children = parents.select("tree", "place", "members", F.explode(F.sequence(
        F.lit(0), F.size("members") - 1)).alias("at"))
    return children.select(
        _node(F.col("tree"), level - 1, F.col("place") * FANOUT + F.col("at")).alias("node"),
        _node(F.col("tree"), level, F.col("place")).alias("up"),
        F.array(_siblings(F.col("members"), F.col("at"))).cast(STEPS).alias("siblings"),
        F.lit(None).cast("string").alias("subroot"))


def with_proofs(rows: DataFrame, digest: str, order: list[str], group: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``siblings``: the proof that a row belongs to the table.

    ``digest`` names the column with the hash of each row. Leaves stand in the
    order of the columns ``order``, nulls first; equal rows in any order, and
    each is a leaf of its own. Groups are ordered bytewise, null first. All
    columns are kept and carried through two shuffles, so select only those that
    are needed; columns with the names of the new ones are replaced. A table
    without rows has no root and gives no rows.
    """
    spark = rows.sparkSession
    folder = new_output_dir(spark, "merkle")
    kept = [c for c in rows.columns if c not in ("subroot", "root", "siblings")]
    packed = rows.select(F.struct(*kept).alias("row"), F.col(digest).alias("digest"), F.coalesce(
        F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree"), *(
        F.col(c).alias(f"order{i}") for i, c in enumerate(order)))
    number_rows(packed, [F.col(f"order{i}") for i in range(len(order))], F.col("tree")).select(
        "row", "digest", "tree", "place", "group_size").write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")

    subroots, parents = _grow(leaves.drop("row"), f"{folder}/groups")
    number_rows(subroots, [F.col("tree")]).write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots")
    roots, top_parents = _grow(subroots.select(F.lit(TOP).alias("tree"), "place", "group_size", "digest"), f"{folder}/top")
    root = roots.first()
    if root is None:
        return rows.select(*kept, F.lit("").alias("subroot"), F.lit("").alias("root"),
                           F.array().cast(STEPS).alias("siblings")).limit(0)

    # a group's root goes on as a leaf of the top tree
    none = F.array().cast(STEPS)
    links = subroots.select(
        F.struct("tree", "level", F.lit(0).cast("long").alias("place")).alias("node"),
        _node(F.lit(TOP), 0, F.col("place")).alias("up"), none.alias("siblings"), F.col("digest").alias("subroot"))
    for level, nodes in [*enumerate(parents[1:], 2), *enumerate(top_parents, 1)]:
        links = links.unionByName(_links(nodes, level))
    top = _node(F.lit(TOP), root["level"], F.lit(0))
    paths = _jump(links, top, f"{folder}/paths")

    # rows take their first step and their parent's way at once; only sixteen share a parent
    first = F.when(F.col("group_size") == 1, _node(F.col("tree"), 0, F.lit(0))).otherwise(
        _node(F.col("tree"), 1, F.floor(F.col("place") / FANOUT)))
    ways = paths.join(parents[0].select(_node(F.col("tree"), 1, F.col("place")).alias("node"), "members"), "node", "left")
    found = leaves.withColumn("node", first).join(ways, "node")
    own = F.when(F.col("members").isNull(), none).otherwise(F.array(_siblings(
        F.col("members"), (F.col("place") % FANOUT).cast("int"))).cast(STEPS))
    return found.select("row.*", "subroot", F.lit(root["digest"]).alias("root"),
                        F.concat(own, F.col("siblings")).alias("siblings"))


def _jump(links: DataFrame, top: Column, folder: str) -> DataFrame:
    """node, siblings up to ``top``, and subroot, for all nodes of ``links`` and ``top`` itself."""
    spark = links.sparkSession
    own = spark.range(1).select(top.alias("node"), top.alias("up"), F.array().cast(STEPS).alias("siblings"),
                                F.lit(None).cast("string").alias("subroot"))
    links.unionByName(own).write.parquet(f"{folder}/0")
    turn = 0
    while True:
        ways = spark.read.parquet(f"{folder}/{turn}")
        going = ways.where(F.col("up") != top)
        if going.isEmpty():
            return ways.drop("up")
        further = ways.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("siblings").alias("more"),
                              F.col("subroot").alias("later"))
        going.join(further, "up").select(
            "node", F.col("next").alias("up"), F.concat("siblings", "more").alias("siblings"),
            F.coalesce("subroot", "later").alias("subroot")).unionByName(
            ways.where(F.col("up") == top)).write.parquet(f"{folder}/{turn + 1}")
        turn += 1
