"""A Merkle manifest of a table: one root hash that vouches for every row, and proofs to check rows by.

Each row is a leaf, the SHA-256 of its columns. The leaves of a group stand in id order;
every ``FAN`` neighbours are hashed into a node, those again, until the group's own root
is left. The groups' roots are joined into one root in the same way.

No task sees a whole tree. Nodes are dealt into superblocks, subtrees of a few levels.
On the way up each superblock only yields its top. On the way down its nodes meet the
proof of that top, the "outer" part, in one cogroup, where the superblock's levels are
built, both parts of each proof are joined, and the presented leaf is folded to the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odometer.workspace import run_folder, table_path

#: Nodes under one node, and levels of a superblock.
FAN, HEIGHT = 8, 4
#: Groups that are sent to every task; more are joined by a shuffle.
SMALL = 100_000
NODES = "tree long, pos long, n long, digest string"


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 (hex) of the values in order: each ``-`` if null, else its length in UTF-8 bytes, a colon and itself."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def written(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """The rows, written once, with ``row``: their place from 0 in the given order, null first."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    rows = written(sorted_rows.withColumn("__at", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("__task", F.shiftright("__at", 33)).withColumn("__at", F.col("__at").bitwiseAND((1 << 33) - 1))
    # One row per writing task, so small enough for one task's window and for a broadcast.
    before = rows.groupBy("__task").agg(F.count("*").alias("n")).select("__task", (F.sum("n").over(Window.orderBy("__task")) - F.col("n")).alias("before"))
    return rows.join(F.broadcast(before), "__task").withColumn("row", F.col("before") + F.col("__at")).drop("__task", "__at", "before")


def levels(digests: list[str], n: int, height: int) -> list[list[str]]:
    """A superblock's levels from its nodes up; ``n`` is the number of nodes beside them in the whole tree."""
    out = [digests]
    while n > 1 and len(out) <= height:
        below = out[-1]
        out.append([sha256("".join(below[i : i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
        n = -(-n // FAN)
    return out


def fold(leaf: str, proof: Sequence[str]) -> str:
    """The root that a leaf leads to. A proof holds, level by level, the siblings on its left and those on its right."""
    for left, right in zip(proof[::2], proof[1::2]):
        leaf = sha256(f"{left}{leaf}{right}".encode()).hexdigest()
    return leaf


def block_top(nodes: pd.DataFrame, height: int) -> pd.DataFrame:
    """The top of one superblock, a node of the tree above."""
    nodes = nodes.sort_values("pos")
    first = nodes.iloc[0]
    top = levels(nodes["digest"].tolist(), int(first.n), height)[-1][0]
    return pd.DataFrame({"tree": [first.tree], "pos": [first.pos // FAN**height], "n": [-(-first.n // FAN**height)], "digest": [top]})


def proofs(nodes: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    """Every node of one superblock with its whole proof, given that of the superblock's top."""
    nodes = nodes.sort_values("pos")
    above = outer.iloc[0]
    built = levels(nodes["digest"].tolist(), int(nodes["n"].iloc[0]), height)
    out = []
    for place in range(len(nodes)):
        proof = []
        for level in built[:-1]:
            start = place - place % FAN
            proof += ["".join(level[start:place]), "".join(level[place + 1 : start + FAN])]
            place //= FAN
        out.append(proof + list(above.proof))
    nodes = nodes.assign(proof=out, subroot=above.subroot, root=above.root)
    return nodes.assign(folded_root=list(map(fold, nodes["shown"], out))) if "shown" in nodes else nodes


def superblock(height: int) -> Column:
    """The place of a node's superblock in its tree."""
    return F.floor(F.col("pos") / FAN**height)


def climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, and the tops of their superblocks, of those, and so on up to one node per tree."""
    steps = [nodes]
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1 or len(steps) == 1:
        steps.append(written(steps[-1].select("tree", "pos", "n", "digest").groupBy("tree", superblock(height)).applyInPandas(lambda block: block_top(block, height), NODES), "manifest-tops"))
        most = -(-most // FAN**height)
    return steps


def descend(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """The nodes with proof, subroot and root, from those of their superblocks' tops; presented leaves also with folded_root."""
    added = ["proof array<string>", "subroot string", "root string", *(["folded_root string"] if "shown" in nodes.columns else [])]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema.fields), *added])
    above = outer.select("tree", "pos", "proof", "subroot", "root").groupBy("tree", "pos")
    return nodes.groupBy("tree", superblock(height)).cogroup(above).applyInPandas(lambda block, top: proofs(block, top, height), schema)


def manifest(df: DataFrame, leaf: Column, group: str, id_column: str, presented: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """A row per input row: the id, leaf, subroot (its group's root), root, proof, folded_root and verified.

    Groups stand in ascending order, null first, and leaves in ascending order of the id,
    null first, equal ids by their leaf. ``proof`` is as ``fold`` takes it. ``folded_root``
    is what the ``presented`` leaf leads to, the row's own unless given; ``verified`` tells
    whether that is the root. ``height`` is the number of levels of a superblock. Repeated rows are leaves of their own. Other columns are ignored.
    """
    rows = df.select(F.col(id_column).alias("id"), F.col(group).cast("string").alias("part"), leaf.alias("digest"), (leaf if presented is None else presented).alias("shown"))
    rows = numbered(rows, ["part", "id", "digest", "shown"], "manifest-leaves")
    trees = numbered(rows.groupBy("part").agg(F.min("row").alias("first"), F.count("*").alias("n")), ["part"], "manifest-groups").withColumnRenamed("row", "tree")
    many = trees.count()
    own = (trees if many > SMALL else F.broadcast(trees)).withColumnRenamed("part", "of")
    leaves = rows.join(own, F.col("part").eqNullSafe(F.col("of"))).select("tree", (F.col("row") - F.col("first")).alias("pos"), "n", "digest", F.col("id").cast("string").alias("id"), "shown")

    inner = climb(leaves, height)
    subroots = inner[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(many).cast("long").alias("n"), "digest")
    outer = climb(subroots, height)
    known = outer[-1].select("*", F.array().cast("array<string>").alias("proof"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(outer[:-1]):
        known = descend(nodes, known, height)
    known = known.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), "proof", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(inner[:-1]):
        known = descend(nodes, known, height)
    same_type = F.col("id").cast(df.schema[id_column].dataType).alias(id_column)
    return known.select(same_type, F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents by language, checked against a copy in which a third of the texts lost their capitals.

    Returns every document's leaf, roots, a digest of its proof, and whether the copy's row still leads to the root.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    leaf = lambda text: leaf_hash([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    copy = F.when(changed, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    checked = manifest(docs, leaf(F.col("text")), group="lang", id_column="doc_id", presented=leaf(copy))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"), "folded_root", "verified")
