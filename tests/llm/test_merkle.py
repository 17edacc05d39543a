import random
from hashlib import sha256

import pytest

from hydrofeed.llm.merkle import folded, merkle_manifest, proof_hash, record_hash


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fan_out):
    """Top of a tree and each leaf's siblings, level by level, worked out one run at a time."""
    proofs, owners, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(at, min(at + fan_out, len(nodes))) for at in range(0, len(nodes), fan_out)]
        for run in runs:
            for node in run:
                for leaf in owners[node]:
                    proofs[leaf] += [nodes[x] for x in run if x != node]
        nodes, owners = [digest(*(nodes[x] for x in run)) for run in runs], [[leaf for x in run for leaf in owners[x]] for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fan_out", [2, 3, 5])
def test_manifest_matches_a_tree_built_by_hand(spark, fan_out):
    r = random.Random(fan_out)
    rows = [(i, r.choice(["a", "b", "é", "B"]), r.choice(["", "text", None, "né"])) for i in range(60)]
    rows += [(100, None, "x"), (7, "b", "again"), (7, "b", "again"), (None, "a", None), (5, "alone", "y"), (6, "", "no name")]
    df = spark.createDataFrame(rows, "id long, kind string, root string").withColumn("leaf", record_hash("id", "kind", "root")).withColumnRenamed("root", "Tree")
    found = merkle_manifest(df, "leaf", "kind", "id", fan_out)
    found = found.withColumn("again", folded("leaf")).withColumn("other", folded(record_hash("Tree"))).withColumn("hash", proof_hash())

    def field(x):
        return "-" if x is None else f"{len(str(x).encode())}:{x}"

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(field, row)), row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([x[2] for x in sorted(groups[g], key=lambda x: x[:3])], fan_out) for g in names}
    root, upper = tree([trees[g][0] for g in names], fan_out)
    expected = [(*x[3], x[2], trees[g][0], root, digest(*trees[g][1][i], *upper[names.index(g)]))
                for g in names for i, x in enumerate(sorted(groups[g], key=lambda x: x[:3]))]
    got = found.collect()
    assert sorted(map(str, expected)) == sorted(str((d.id, d.kind, d.Tree, d.leaf, d.subroot, d.root, d.hash)) for d in got)
    assert all(d.again == root and d.other != root for d in got)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "a", "f" * 64)], "id long, kind string, leaf string")
    assert merkle_manifest(one, "leaf", "kind", "id").collect() == [(1, "a", "f" * 64, "f" * 64, "f" * 64, [])]
    assert merkle_manifest(one.limit(0), "leaf", "kind", "id").collect() == []
