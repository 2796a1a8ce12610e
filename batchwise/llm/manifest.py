"""A hash tree over a dataset, by which anyone can check a single row against one root.

Rows become leaves; within a group, every eight neighbours become their digest until one is left, and
the groups' digests give the root in the same way. The nodes of a level stand side by side in one
string for each aligned block, so that parents and siblings are substrings at fixed places. Each
block of 512 leaves hands one digest up, and the blocks' digests form the next blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwise.llm.places import with_places
from batchwise.llm.texts import saved

#: Nodes that share a parent, levels in a block, and hex digits of a digest.
RUN, LEVELS, DIGITS = 8, 3, 64
BLOCK = RUN**LEVELS
def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of a row's values in order: each as its length in UTF-8, a colon and the value; null as a hyphen."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, level: digest(F.concat(level["before"], node, level["after"])))


def proof(path: Column) -> Column:
    """All siblings in one string, from the leaf's to the root's, left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def add_manifest(rows: DataFrame, leaf: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Append `subroot`, the digest of the row's group, `root`, that of all groups, and `path`, its siblings.

    Leaves stand by `order`, nulls first, then by digest; groups by name, null first. So the manifest
    doesn't depend on the order of the input. Columns of `rows` with those three names are left out.
    No rows give no rows.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "path")]
    nodes = rows.select(
        F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("node"), F.struct(*kept).alias("row")
    )
    placed = with_places(saved(nodes), "group", ["order", "node"]).drop("order")
    return _with_paths(placed, _join_groups).select("row.*", "subroot", "root", "path")


def _join_groups(groups: DataFrame) -> DataFrame:
    """The tree above the groups: root and siblings of each group's digest."""
    named = groups.select(F.lit(0).alias("group"), F.col("group").alias("name"), "node")
    tree = _with_paths(with_places(named, "group", ["name"]), _at_root)
    return tree.select(F.col("name").alias("group"), F.col("node").alias("subroot"), "root", "path")


def _at_root(groups: DataFrame) -> DataFrame:
    none = F.array().cast("array<struct<before:string,after:string>>")
    return groups.select("group", F.col("node").alias("subroot"), F.col("node").alias("root"), none.alias("path"))


def _parents(level: Column) -> Column:
    """The digests of each run of a level, side by side as well."""
    starts = F.sequence(F.lit(1), F.length(level), F.lit(RUN * DIGITS))
    return F.array_join(F.transform(starts, lambda start: digest(level.substr(start, F.lit(RUN * DIGITS)))), "")


def _siblings(level: Column, number: Column) -> Column:
    """The digests before and after a node in its run."""
    in_run = number % RUN
    start = (number - in_run) * DIGITS + 1
    before = level.substr(start, in_run * DIGITS)
    after = level.substr(start + (in_run + 1) * DIGITS, (RUN - 1 - in_run) * DIGITS)
    return F.struct(before.alias("before"), after.alias("after"))


def _with_paths(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append subroot, root and path to nodes with a group, a place in it and the group's total.

    `above` gives the same for the digests of whole groups.
    """
    kept = [c for c in nodes.columns if c not in ("group", "place", "total")]
    members = F.collect_list(F.struct("place", *kept))
    members = F.array_sort(members, lambda a, b: (a["place"] - b["place"]).cast("int"))
    block = F.floor(F.col("place") / BLOCK).alias("block")
    blocks = saved(nodes.groupBy("group", "total", block).agg(members.alias("members")))
    # A group of several blocks rises by all levels of a block; a smaller one until a single node is left.
    rises = F.lit(LEVELS)
    for level in reversed(range(LEVELS)):
        rises = F.when(F.col("total") <= RUN**level, level).otherwise(rises)
    levels = [f"level{k}" for k in range(LEVELS + 1)]
    tall = blocks.withColumn("rises", rises).withColumn(levels[0], F.array_join("members.node", ""))
    for lower, upper in zip(levels, levels[1:]):
        tall = tall.withColumn(upper, _parents(F.col(lower)))
    tops = tall.select("group", "block", "total", F.array(*levels)[F.col("rises")].alias("node"))
    if (blocks.agg(F.max("total")).first()[0] or 0) > BLOCK:
        total = F.ceil(F.col("total") / BLOCK).alias("total")
        higher = _with_paths(tops.select("group", F.col("block").alias("place"), total, "node"), above)
    else:
        higher = above(tops.select("group", "node")).withColumn("place", F.lit(0))
    higher = higher.select(
        F.col("group").alias("_group"), F.col("place").alias("_block"), "subroot", "root", F.col("path").alias("higher")
    )
    same = F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block"))
    each = tall.join(higher, same).withColumn("member", F.explode("members")).withColumn("at", F.col("member.place") % BLOCK)
    path = [_siblings(F.col(levels[k]), F.floor(F.col("at") / RUN**k)) for k in range(LEVELS)]
    path = F.concat(F.slice(F.array(*path), F.lit(1), F.col("rises")), F.col("higher"))
    names = [F.col(f"member.{c}").alias(c) for c in kept]
    return each.select("group", F.col("member.place").alias("place"), *names, "subroot", "root", path.alias("path"))
