"""Corpus table readers and document preprocessing settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# File names in the tokenizer directory.
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

SEQUENCE_TOKENS = 1024
END_ID = 2
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
# One in every N documents is held out from training.
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


@dataclass(frozen=True)
class Corpus:
    """A folder of Parquet tables named ``<table>.parquet``. Only the tables read need to exist."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the labels table: ``quality`` (0 or 1) for a subset of ``doc_id`` values."""
        return self._read("labels")

    def pages(self) -> DataFrame:
        """Read the pages table: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    def benchmark(self) -> DataFrame:
        """Read the benchmark table: ``item_id`` and ``text``."""
        return self._read("benchmark")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
