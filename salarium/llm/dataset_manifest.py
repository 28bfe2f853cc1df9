"""Merkle manifest of a corpus: one root for all rows, and a proof for each.

Rows are leaves.  The leaves of a source form a tree in which every three
neighbours become one node, and the roots of the sources form a tree of the
same kind.  Trees are cut into superblocks of 3**7 neighbours.  On the way up,
each superblock becomes one node of the next table, until a tree has one node
left.  On the way down, the nodes of a superblock and the outer nodes that its
proofs need meet in one group, which reduces the superblock once more, joins
both parts of each proof and folds them.  A group never holds more than one
superblock, whatever the size of a source.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.ordering import numbered
from salarium.llm.tables import read_table
from salarium.workspace import checkpointed

FAN, HEIGHT = 3, 7
_BLOCK = FAN**HEIGHT


def row_digest(*columns: Column) -> Column:
    """SHA-256 (hex) of the values, each behind its length in UTF-8 bytes and a colon; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def levels(digests: list[str], size: int) -> Iterator[list[str]]:
    """The nodes of a superblock, level by level; its tree has ``size`` nodes on the first."""
    yield digests
    for _ in range(HEIGHT):
        if size == 1:
            return
        runs = range(0, len(digests), FAN)
        digests = [sha256("".join(digests[i : i + FAN]).encode()).hexdigest() for i in runs]
        size = -(-size // FAN)
        yield digests


def local_proofs(digests: list[str], size: int) -> list[str]:
    """For each node of a superblock its siblings up to the superblock's top.

    A proof has a step for each level, lowest first.  A step is
    ``left/right;``: the digests on either side of the node's own place.
    """
    steps = [
        [f"{''.join(nodes[i - i % FAN : i])}/{''.join(nodes[i + 1 : i - i % FAN + FAN])};" for i in range(len(nodes))]
        for nodes in list(levels(digests, size))[:-1]
    ]
    return ["".join(own[i // FAN**k] for k, own in enumerate(steps)) for i in range(len(digests))]


def fold(digest: str, proof: str) -> str:
    """The root that a digest and the siblings of its proof lead to."""
    for step in proof.split(";")[:-1]:
        left, right = step.split("/")
        digest = sha256(f"{left}{digest}{right}".encode()).hexdigest()
    return digest


def _with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {_BLOCK}"))


def _tables_up(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, place, size, digest, claim) and the tables above it; the last has one node for each tree."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        first = block.iloc[0]
        *_, (digest,) = levels(block["digest"].tolist(), int(first["size"]))
        row = (first["tree"], first["block"], -(-first["size"] // _BLOCK), digest, digest)
        return pd.DataFrame([row], columns=["tree", "place", "size", "digest", "claim"])

    tables, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(tables) == 1:
        below = _with_block(tables[-1]).select("tree", "place", "size", "digest", "block")
        blocks = below.groupBy("tree", "block").applyInPandas(top, "tree string, place long, size long, digest string, claim string")
        tables.append(checkpointed(blocks))
        largest = -(-largest // _BLOCK)
    return tables


def _prove_block(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The nodes of a superblock with their proofs, given the row of its top; folds the claims."""
    block = block.sort_values("place").drop(columns="block")
    rest, subroot, root = above[["proof", "subroot", "root"]].iloc[0]
    proofs = [own + rest for own in local_proofs(block["digest"].tolist(), int(block["size"].iloc[0]))]
    return block.assign(proof=proofs, subroot=subroot, root=root, folded=list(map(fold, block["claim"], proofs)))


def _proofs_down(tables: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The lowest of ``tables`` with the proof of each node and folded, the root that its claim leads to.

    ``outer`` (tree, place, proof, subroot, root) has the proofs of the trees'
    own roots; subroot and root are handed down.
    """
    for nodes in reversed(tables[:-1]):
        schema = nodes.select("*", *(F.lit("").alias(c) for c in ("proof", "subroot", "root", "folded"))).schema
        above = outer.select("tree", F.col("place").alias("block"), "proof", "subroot", "root").groupBy("tree", "block")
        outer = _with_block(nodes).groupBy("tree", "block").cogroup(above).applyInPandas(_prove_block, schema)
    return outer


def prove_rows(leaves: DataFrame) -> DataFrame:
    """Manifest of ``leaves`` (doc_id, source, leaf, claim), one row for each.

    ``leaf`` is the digest of a row as published, ``claim`` that of the row as
    received.  Adds subroot (of the source), root, proof (see
    ``local_proofs``) and folded, the root that the claim leads to: it equals
    root if the row is as published.  The leaves of a source stand by doc_id,
    null first, and among equal ids by digest, so repeated rows have a place
    each.  Sources stand by name, null first.  An empty table gives no row.
    Other columns are left out.
    """
    kind = leaves.schema["doc_id"].dataType
    # A letter before each name keeps null apart from an empty name, and first.
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))
    keyed = checkpointed(leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "claim"))
    # Text, as pandas would turn numbers with a null among them into floats.
    placed = numbered(keyed, "tree", "doc_id", "digest").withColumn("doc_id", F.col("doc_id").cast("string"))
    sources = _tables_up(placed)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest", "claim")
    forest = _tables_up(numbered(subroots, "tree", "member"))
    top = forest[-1].select("tree", "place", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    outer = _proofs_down(forest, top).select(
        F.col("member").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root"
    )
    return _proofs_down(sources, outer).select(
        F.col("doc_id").cast(kind).alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded"
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of ``documents``, checked against a copy that lost its line breaks in every other document.

    Documents whose id has an even checksum are compared as they read without
    line feeds, the others as they are.  ``proof_sha256`` is the digest of all
    siblings of a proof.
    """
    docs = read_table(spark, tables_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    received = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        "doc_id", "source", row_digest(*others, F.col("text")).alias("leaf"), row_digest(*others, received).alias("claim")
    )
    return prove_rows(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.translate("proof", "/;", ""), 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )
