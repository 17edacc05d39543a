"""A Merkle tree over the rows of a table, with a proof for every row.

Nodes of one level are numbered, so a node's siblings have places that can be computed: the
place with its last bit flipped in a binary tree, other slots of the same run otherwise. Every
level joins its nodes with their siblings by these places; the rows in slot zero then give the
parents. A row's proof is gathered on the way back down, one step for each level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrofeed.llm.numbering import numbered
from hydrofeed.llm.text import written

PROOF = "array<struct<left:string,right:string>>"
ADDED = ("subroot", "root", "proof")


def record_hash(*columns: str | Column) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and its text, and nulls as a dash."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Nodes with the digests of the siblings before and after them, joined to one text each."""
    slot, found = F.col("place") % fan_out, nodes
    for step in range(1, fan_out):
        place = F.col("place").bitwiseXOR(F.lit(1)) if fan_out == 2 else F.col("place") - slot + (slot + step) % fan_out
        other = nodes.select("tree", F.col("place").alias("sibling"), F.col("digest").alias(f"digest_{step}"))
        found = found.withColumn("sibling", place).join(other, ["tree", "sibling"], "left").drop("sibling")
    steps = range(1, fan_out)
    left = F.concat_ws("", *(F.when(slot + s >= fan_out, F.col(f"digest_{s}")) for s in steps))
    right = F.concat_ws("", *(F.when(slot + s < fan_out, F.col(f"digest_{s}")) for s in steps))
    return found.select(*nodes.columns, left.alias("left"), right.alias("right"))


def prove(leaves: DataFrame, fan_out: int) -> DataFrame:
    """Leaves with ``top``, the digest of their tree, and ``proof``, their siblings on each level.

    ``leaves`` has tree, place, width (leaves of the tree) and digest; other columns are kept. Trees of
    all sizes grow together, and each one leaves when a single node remains. Every level is
    written, so a lost executor costs its own tasks only.
    """
    width = leaves.agg(F.max("width")).first()[0] or 0
    levels = [written(with_siblings(leaves, fan_out), "level")]
    while width > 1:
        inner = levels[-1].where((F.col("width") > 1) & (F.col("place") % fan_out == 0))
        parents = inner.select("tree", F.floor(F.col("place") / fan_out).alias("place"), F.ceil(F.col("width") / fan_out).alias("width"),
                               F.sha2(F.concat("digest", "right"), 256).alias("digest"))
        levels.append(written(with_siblings(parents, fan_out), "level"))
        width = -(-width // fan_out)
    found = None
    for level in reversed(levels):
        here = level.where("width = 1").select("*", F.col("digest").alias("top"), F.array().cast(PROOF).alias("proof"))
        if found is not None:
            above = found.select("tree", F.col("place").alias("parent"), "top", F.col("proof").alias("rest"))
            below = level.where("width > 1").withColumn("parent", F.floor(F.col("place") / fan_out)).join(above, ["tree", "parent"])
            here = here.union(below.select(*level.columns, "top", F.concat(F.array(F.struct("left", "right")), "rest").alias("proof")))
        found = here
    return found


def merkle_manifest(rows: DataFrame, leaf: str, group: str, order: str, fan_out: int = 2) -> DataFrame:
    """``rows`` with the digests of their group (``subroot``) and of the table (``root``) and a ``proof``.

    ``leaf`` names the column with each row's own digest. The leaves of a group, by ``order`` and
    then by digest, are one tree; the groups' digests, by group, are another. While several nodes remain, each
    run of ``fan_out`` of them becomes the SHA-256 of its digests, also a last run of fewer.
    Nulls come first in both orders and form a group of their own; repeated rows are leaves
    each; a table without rows has no root. Columns of ``rows`` named subroot, root or proof are replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in ADDED]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(F.struct(*kept).alias("row"), tree.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"))
    groups = written(prove(numbered(leaves, "tree", ["key", "digest"]).drop("key", "part"), fan_out), "proofs")
    subroots = groups.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("digest"))
    whole = prove(numbered(subroots, "tree", ["group"]).drop("part"), fan_out)
    whole = whole.select(F.col("group").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("rest"))
    return groups.join(whole, "tree").select("row.*", F.col("top").alias("subroot"), "root", F.concat("proof", "rest").alias("proof"))


def folded(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a row's digest and its proof lead to: that of the manifest if the row is unchanged."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_hash(proof: str | Column = "proof") -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
