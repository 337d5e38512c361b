"""Merkle manifest of a corpus: one root hash covering all documents, with short inclusion proofs.

Each source has a Merkle tree over its documents, and a top-level tree combines the per-source roots
(*subroots*) into the root. Only digests are shuffled, and large sources are spread across tasks.

Every row is a leaf, including duplicates. Null and empty fields hash differently, and texts of any
length are hashed in full. Sources are sorted in byte order and documents by ID, nulls first, with
ties broken by digest. Other columns are ignored unless explicitly requested. Empty input produces a
manifest with no leaves and a root of ``None``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.hash_forest import HashForest, compute_root_from_proof
from slotcast.llm.ranking import with_rank
from slotcast.operators.joins import join_lookup_table
from slotcast.session import materialize
from slotcast.sources.filesystem import FileSystemClient

FANOUT = 3
SUMMARY_FILE = "manifest.json"
_TABLES = ("leaves", "sources", "source_nodes", "top_nodes")


def leaf_digest(text_col: str = "text") -> Column:
    """Return the SHA-256 digest of a document's fields, reading its text from ``text_col``."""
    fields = ("doc_id", "source", "lang", "n_chars", text_col)
    return F.sha2(F.concat(*map(_length_prefixed, fields)), 256)


def _length_prefixed(name: str) -> Column:
    """Prefix a value with its byte length so rows serialize unambiguously. Null becomes ``-``."""
    value = F.col(name).cast("string")
    return F.coalesce(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")
    )


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a corpus.

    Attributes:
        leaves: Each document's ``doc_id``, ``leaf`` digest, ``rank`` and ``tree``.
        sources: Each ``source`` with its ``tree``, ``size``, ``subroot`` and ``rank``.
    """

    leaves: DataFrame
    sources: DataFrame
    source_trees: HashForest
    top_tree: HashForest
    root: str | None

    @classmethod
    def build(
        cls, docs: DataFrame, fanout: int = FANOUT, **extra_cols: Column
    ) -> Manifest:
        """Build a manifest in a single scan of ``docs``, adding ``extra_cols`` to the leaves."""
        aliased_cols = (column.alias(name) for name, column in extra_cols.items())
        digests = materialize(
            docs.select("doc_id", "source", leaf_digest().alias("leaf"), *aliased_cols)
        )
        ranked, _ = with_rank(digests, "rank", "source", "doc_id", "leaf")
        ranked = ranked.withColumn("framed", _length_prefixed("source"))
        range_aggs = F.min("rank").alias("tree"), F.count("*").alias("size")
        source_ranges = materialize(ranked.groupBy("framed", "source").agg(*range_aggs))
        source_ranges, n_sources = with_rank(source_ranges, "rank", "tree")
        leaves = join_lookup_table(
            ranked, source_ranges.select("framed", "tree", "size"), ["framed"], "inner"
        )
        leaves = materialize(leaves.drop("framed", "source"))

        max_source_size = source_ranges.agg(F.max("size")).first()[0] or 0
        source_trees = HashForest.grow(
            leaves.withColumn("digest", F.col("leaf")), fanout, max_source_size
        )
        subroots = source_trees.roots().withColumnRenamed("digest", "subroot")
        sources = materialize(source_ranges.drop("framed").join(subroots, "tree"))
        top_leaves = sources.selectExpr(
            "0L AS tree", f"{n_sources}L AS size", "rank", "subroot AS digest"
        )
        top_tree = HashForest.grow(top_leaves, fanout, n_sources)
        root_row = top_tree.roots().first()
        return cls(
            leaves.drop("size"),
            sources,
            source_trees,
            top_tree,
            root_row and root_row.digest,
        )

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. The summary file holding the root is written last."""
        tables = self.leaves, self.sources, self.source_trees.nodes, self.top_tree.nodes
        for name, table in zip(_TABLES, tables):
            table.write.parquet(f"{folder}/{name}.parquet")
        heights = [self.source_trees.height, self.top_tree.height]
        summary = {
            "root": self.root,
            "fanout": self.top_tree.fanout,
            "heights": heights,
        }
        FileSystemClient(self.leaves.sparkSession).write_text(
            f"{folder}/{SUMMARY_FILE}", json.dumps(summary)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest written by ``save``."""
        summary_json = FileSystemClient(spark).read_text(f"{folder}/{SUMMARY_FILE}")
        if summary_json is None:
            raise FileNotFoundError(f"{folder} holds no finished manifest")
        summary = json.loads(summary_json)
        leaves, sources, *nodes = (
            spark.read.parquet(f"{folder}/{t}.parquet") for t in _TABLES
        )
        forests = (
            HashForest(n, summary["fanout"], h)
            for n, h in zip(nodes, summary["heights"])
        )
        return cls(leaves, sources, *forests, summary["root"])

    def with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add ``subroot``, ``root`` and inclusion ``proof`` columns to any subset of the leaves."""
        top_proofs = self.top_tree.with_proofs(
            self.sources.select("rank", "tree", "subroot")
        )
        top_proofs = materialize(
            top_proofs.selectExpr("tree", "subroot", "proof AS upper_proof")
        )
        leaf_proofs = self.source_trees.with_proofs(
            join_lookup_table(leaves, top_proofs, ["tree"], "inner")
        )
        return leaf_proofs.withColumns(
            {
                "proof": F.concat("proof", "upper_proof"),
                "root": F.lit(self.root).cast("string"),
            }
        ).drop("upper_proof")

    def verify(self, leaves: DataFrame) -> DataFrame:
        """Verify the ``presented`` digest of each row in ``leaves``.

        Adds the ``with_proofs`` columns, the ``folded_root`` recomputed from the digest and its
        proof, and a ``verified`` flag indicating whether it matches the manifest root.
        """
        leaf_proofs = self.with_proofs(leaves)
        recomputed = leaf_proofs.withColumn(
            "folded_root", compute_root_from_proof("presented", "proof")
        )
        return recomputed.withColumn("verified", F.col("folded_root") == F.col("root"))

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` that was 'added', 'removed' or 'altered' in a later snapshot."""
        expected = self.leaves.selectExpr("doc_id", "leaf", "1 AS listed", "0 AS found")
        actual = docs.select("doc_id", leaf_digest(), F.lit(0), F.lit(1))
        count_aggs = [F.sum(name).alias(name) for name in ("listed", "found")]
        change_type = "CASE 0 WHEN listed THEN 'added' WHEN found THEN 'removed' ELSE 'altered' END"
        return (
            expected.union(actual)
            .groupBy("doc_id", "leaf")
            .agg(*count_aggs)
            .groupBy("doc_id")
            .agg(F.expr("any(listed != found) AS differs"), *count_aggs)
            .filter("differs")
            .selectExpr("doc_id", f"{change_type} AS change")
        )


def verify_received_texts(docs: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Verify each document's ``received_text`` against the manifest of the original ``text``.

    Returns the original ``doc_id``, ``leaf``, ``subroot`` and ``root``, plus ``proof_sha256`` (a
    digest of all sibling hashes from leaf to root), ``folded_root`` and ``verified``.
    """
    manifest = Manifest.build(docs, fanout, presented=leaf_digest("received_text"))
    siblings = F.transform(
        "proof", lambda step: F.concat_ws("", step["left"], step["right"])
    )
    proof_digest = F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256")
    results = manifest.verify(manifest.leaves)
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )
