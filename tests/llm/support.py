"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "files": pa.schema({"path": pa.string(), "text": pa.string()}),
}
# Names that the operators use for output and intermediate columns.
CLASHING_NAMES = (
    """copy count fields fingerprint folder host ids kept key_hash label length license
    n_words node own piece rank removed row row_key score spans tree word""".split()
)
SYLLABLES = "ba be di do fu ga ke li lo ma ne po ra si tu va".split()
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE if lower else {})
    )


def prose(seed: int, num_words: int = 80) -> str:
    """Generate a single line of random sentences from a seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> tuple:
    """Build a row for the ``documents`` table."""
    return (doc_id, text, "en", source, None if text is None else len(text))


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls in every column, empty and long texts, and duplicate rows and ids."""
    return [
        document(1000, None),
        document(1001, ""),
        document(1002, " \t\r\n\x0b\x0c"),
        document(1003, "One"),
        document(1004, "  TWO\twords "),
        document(1005, "É\xa0İ  😀 漢字\x00 \x1c it's\r\n\n\n end\n"),
        document(1006, prose(1006, 70_000)),
        *[document(1007, prose(1007))] * 3,
        document(1008, prose(1008)),
        document(1008, prose(2008)),
        document(None, prose(1009)),
        (1010, prose(1010), None, None, None),
        (None, None, None, None, None),
    ]


def to_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build one of the ``SCHEMAS`` tables, adding a string column for each of ``CLASHING_NAMES``."""
    schema = SCHEMAS[table_name]
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column_name in CLASHING_NAMES:
        table = table.append_column(
            column_name, pa.array(["extra"] * len(rows), pa.string())
        )
    return table


def make_df(
    spark: SparkSession, rows: Sequence[tuple], table_name: str = "documents"
) -> DataFrame:
    """Create a DataFrame with at most two partitions using ``to_arrow_table``."""
    return spark.createDataFrame(to_arrow_table(table_name, rows)).coalesce(2)


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write every corpus table to ``folder`` as Parquet, leaving omitted tables empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in Python."""
    return bool(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().sparkPlan().toString()
        )
    )


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of ``text``."""
    return hashlib.sha256(text.encode()).hexdigest()


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
