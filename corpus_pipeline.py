"""Turn raw documents into packed training sequences: filter, clean, deduplicate, redact, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.llm.corpus import Corpus
from slotcast.llm.stages import (
    keep_good_quality,
    keep_one_of_each,
    pack_sequences,
    redact_secrets,
    remove_boilerplate,
)
from slotcast.session import materialize

STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in a corpus folder.

    Each stage's output is materialized as Parquet in the shared folder and read by the next stage.
    """
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
