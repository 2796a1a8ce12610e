"""The hash tree against one that is built level by level on small lists."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from batchwise.llm import manifest
from tests.llm.samples import odd_texts


def H(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return H(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a list of digests, and the siblings of each, level by level."""
    above, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, node in enumerate(above):
            run = nodes[node // 8 * 8 : node // 8 * 8 + 8]
            siblings[k].append("".join(run[: node % 8] + run[node % 8 + 1 :]))
            above[k] = node // 8
        nodes = [H(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def whole_tree(rows: list[tuple]) -> set[tuple]:
    """(leaf, subroot, root, proof) of rows (id, group, leaf)."""
    groups = defaultdict(list)
    for doc_id, group, node in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups[group].append(node)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: climb(groups[name]) for name in names}
    root, upper = climb([trees[name][0] for name in names])
    return {
        (node, trees[name][0], root, "".join(siblings + upper[k]))
        for k, name in enumerate(names)
        for node, siblings in zip(groups[name], trees[name][1])
    }


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 9}, {"a": 513, "b": 1, "": 64, "é": 512, None: 2}, {"a": 5000}])
def test_tree_equals_one_built_level_by_level(spark, sizes):
    rows = [(i if i % 50 else None, name, i) for name, size in sizes.items() for i in range(size)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, place long").withColumn("root", F.lit("own"))
    found = manifest.add_manifest(frame.withColumn("leaf", manifest.leaf_digest("doc_id", "lang", "place")))
    got = found.select("leaf", "subroot", "root", manifest.proof(F.col("path")), manifest.folded(F.col("leaf"), F.col("path")))
    got = got.collect()
    assert len(got) == len(rows)
    assert {tuple(row)[:4] for row in got} == whole_tree([(i, name, leaf(i, name, k)) for i, name, k in rows])
    assert all(row[4] == row[2] for row in got)


def test_odd_rows_and_no_rows(spark, docs):
    leaves = docs.withColumn("leaf", manifest.leaf_digest("doc_id", "text")).withColumn("lang", F.lit(None).cast("string"))
    found = manifest.add_manifest(leaves)
    assert found.columns == [*leaves.columns, "subroot", "root", "path"]
    rows = [*enumerate(odd_texts()), (5, odd_texts()[5]), (None, "lost id")]
    assert sorted(row.leaf for row in found.collect()) == sorted(leaf(i, text) for i, text in rows)
    changed = found.withColumn("other", manifest.leaf_digest("doc_id", F.concat("text", F.lit(" "))))
    verified = manifest.folded(F.col("other"), F.col("path")) == F.col("root")
    assert {(row.text is None, row.ok) for row in changed.withColumn("ok", verified).collect()} == {(True, True), (False, False)}
    assert manifest.add_manifest(leaves.limit(0)).count() == 0
