"""Content extraction using host-level counts, with tasks aligning one group of pages at a time.

Each group is aligned into a wrapper. The wrappers' outlines are then aligned to give every slot a
host-level id. Spark aggregates the groups' counts by that id and joins the totals back.
Alignment is deterministic, so each step rebuilds a group's wrapper from its trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.llm.dom import Block, Node
from slotcast.llm.page_content import ContentFinder, SlotWeight
from slotcast.llm.tree_digests import hash_text, serialize_tree, page_key, unpack
from slotcast.llm.tree_matching import LabelTotals, Wrapper
from slotcast.operators.joins import join_lookup_table
from slotcast.session import materialize, get_parallelism

OUTLINES_PER_MERGE = 64
ROWS_PER_BATCH = 64

GROUP_KEYS = ["host", "group"]
# A count record applies to a whole slot, or to one text or label in it, as identified by its key.
COUNT_KEYS = ["host", "host_slot", "key"]
SLOT_TOTAL_KEY = -1
LABEL_SEED = 1

ALIGNED_SCHEMA = """host string, group bigint, trees array<binary>, outline binary, n_slots int,
    tallies array<struct<slot: int, key: bigint, pages: bigint, chars: bigint, link_chars: bigint>>,
    texts array<struct<slot: int, key: bigint, text: bigint, size: bigint>>"""
MERGED_SCHEMA = (
    "host string, part bigint, group bigint, numbers array<int>, outline binary"
)
WEIGHTS_SCHEMA = """host string, group bigint, weights array<struct<
    slot: int, prose: double, chars: bigint, main_chars: bigint, main_repetition: double>>"""
SELECTED_SCHEMA = "page binary, blocks array<int>"


def select_content_blocks(trees: DataFrame, pages_per_wrapper: int) -> DataFrame:
    """Return the ``page`` key and content ``blocks`` per distinct ``host`` and packed ``tree``."""
    trees = materialize(trees.distinct())
    group_counts = trees.groupBy("host").agg(
        F.ceil(F.count("*") / pages_per_wrapper).alias("groups")
    )
    grouped_trees = join_lookup_table(
        trees, group_counts, ["host"], "inner"
    ).selectExpr("host", "pmod(xxhash64(tree), groups) AS group", "tree")
    aligned = _apply_per_group(grouped_trees, _align_pages, ALIGNED_SCHEMA)
    slot_mapping = _map_host_slots(aligned)
    inputs = _union_by_name(
        aligned.select(*GROUP_KEYS, "trees"),
        materialize(_totals(aligned, slot_mapping)),
    )
    weights = _aggregate_host_weights(
        _apply_per_group(inputs, _weigh, WEIGHTS_SCHEMA), slot_mapping
    )
    return _apply_per_group(
        _union_by_name(inputs, weights), _select_group_blocks, SELECTED_SCHEMA
    )


def _apply_per_group(
    rows: DataFrame, func: Callable[[list[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each group and materialize the result."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        results = (
            row
            for _, group in groupby(records, itemgetter(*GROUP_KEYS))
            for row in func(list(group))
        )
        for chunk in batched(results, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    partitioned = rows.repartition(
        get_parallelism(rows.sparkSession), *GROUP_KEYS
    ).sortWithinPartitions(*GROUP_KEYS)
    return materialize(partitioned.mapInArrow(process_partition, schema))


def _union_by_name(rows: DataFrame, other: DataFrame) -> DataFrame:
    return rows.unionByName(other, allowMissingColumns=True)


def _map_host_slots(aligned: DataFrame) -> DataFrame:
    """Map each group's local slot ids to slot ids in the host-level wrapper."""
    slot_mapping = aligned.selectExpr(
        *GROUP_KEYS, "group AS part", "sequence(0, n_slots - 1) AS host_slots"
    )
    outlines = aligned
    max_group = aligned.agg(F.max("group")).first()[0]
    while max_group:
        parent_group_sql = f"group div {OUTLINES_PER_MERGE} AS group"
        merge_inputs = outlines.selectExpr(
            "host", "group AS part", parent_group_sql, "outline"
        )
        merged = _apply_per_group(merge_inputs, _merge_outlines, MERGED_SCHEMA)
        parent_mapping = merged.selectExpr("host", "part", "group AS parent", "numbers")
        slot_mapping = join_lookup_table(
            slot_mapping, parent_mapping, ["host", "part"], "inner"
        ).selectExpr(
            *GROUP_KEYS,
            "parent AS part",
            "transform(host_slots, slot -> numbers[slot]) AS host_slots",
        )
        outlines = merged.where("outline IS NOT NULL")
        max_group = max_group // OUTLINES_PER_MERGE
    return materialize(slot_mapping)


def _explode_by_host_slot(
    groups: DataFrame, array_col: str, slot_mapping: DataFrame
) -> DataFrame:
    """Explode each group's ``array_col`` into rows and add the ``host_slot`` of each ``slot``."""
    joined = groups.select(*GROUP_KEYS, array_col).join(
        slot_mapping, GROUP_KEYS, "left"
    )
    exploded = joined.select(*GROUP_KEYS, "host_slots", F.inline(array_col))
    return exploded.withColumn("host_slot", F.expr("host_slots[slot]")).drop(
        "host_slots"
    )


def _totals(aligned: DataFrame, slot_mapping: DataFrame) -> DataFrame:
    """Return, per group, the host-level totals for the count keys it shares with other groups."""
    counts = _explode_by_host_slot(aligned, "tallies", slot_mapping)
    count_cols = ("pages", "chars", "link_chars")
    host_totals = counts.groupBy(*COUNT_KEYS).agg(
        F.count("*").alias("groups"), *(F.sum(name).alias(name) for name in count_cols)
    )
    texts = (
        _explode_by_host_slot(aligned, "texts", slot_mapping)
        .select(*COUNT_KEYS, "text", "size")
        .distinct()
    )
    distinct_chars = texts.groupBy(*COUNT_KEYS).agg(
        F.sum("size").alias("distinct_chars")
    )
    shared_totals = materialize(
        host_totals.where("groups > 1").join(distinct_chars, COUNT_KEYS, "left")
    )
    totals_agg = F.collect_list(
        F.struct("slot", "key", *count_cols, "distinct_chars")
    ).alias("totals")
    lookup_keys = counts.select(*COUNT_KEYS, "group", "slot")
    return (
        join_lookup_table(lookup_keys, shared_totals, COUNT_KEYS, "inner")
        .groupBy(*GROUP_KEYS)
        .agg(totals_agg)
    )


def _aggregate_host_weights(
    group_weights: DataFrame, slot_mapping: DataFrame
) -> DataFrame:
    """Return each group's host-level slot weights. Decimals make the sum order-independent."""
    weights = _explode_by_host_slot(group_weights, "weights", slot_mapping)
    slot_keys = ["host", "host_slot"]
    host_weights = weights.groupBy(*slot_keys).agg(
        F.expr("double(sum(CAST(prose AS decimal(38, 18)))) AS prose"),
        F.expr("sum(chars) AS chars"),
        F.expr("max(struct(main_chars, main_repetition)) AS main"),
    )
    weight_struct = F.struct(
        "slot", "prose", "chars", "main.main_chars", "main.main_repetition"
    )
    joined = join_lookup_table(
        weights.select(*slot_keys, "group", "slot"), host_weights, slot_keys, "inner"
    )
    return joined.groupBy(*GROUP_KEYS).agg(
        F.collect_list(weight_struct).alias("weights")
    )


def _align_pages(rows: list[dict]) -> Iterator[dict]:
    trees = sorted(row["tree"] for row in rows)
    wrapper = Wrapper(list(map(unpack, trees)))
    counts, texts = [], []
    for slot_id, slot in enumerate(wrapper.slots):
        counts.append((slot_id, SLOT_TOTAL_KEY, slot.pages, 0, 0))
        counts += [
            (slot_id, text.key(), pages, 0, 0)
            for text, pages in slot.pages_with.items()
        ]
        for label, totals in slot.totals.items():
            key = hash_text(label, LABEL_SEED)
            counts.append((slot_id, key, 0, totals.chars, totals.link_chars))
            texts += [
                (slot_id, key, text.key(), len(text)) for text in slot.texts[label]
            ]
    layout = {"outline": _build_outline(wrapper), "n_slots": len(wrapper.slots)}
    yield rows[0] | layout | {"trees": trees, "tallies": counts, "texts": texts}


def _build_outline(wrapper: Wrapper) -> bytes:
    """Serialize all slots as one tree, with each label's recurring texts or one fallback text."""
    nodes = {}
    for slot in reversed(wrapper.slots):
        blocks = [
            Block(label, text, 0)
            for label, texts in slot.texts.items()
            for text in [text for text in texts if slot.pages_with[text] > 1]
            or [min(texts)]
        ]
        nodes[slot] = Node(
            slot.label, [*blocks, *(nodes[child] for child in slot.children)]
        )
    return serialize_tree(nodes[wrapper.slots[0]])


def _merge_outlines(rows: list[dict]) -> Iterator[dict]:
    """Map each outline's slots to merged slot ids. Only the first row holds the merged outline."""
    rows.sort(key=itemgetter("part"))
    wrapper = Wrapper([unpack(row["outline"]) for row in rows])
    slot_to_id = {slot: slot_id for slot_id, slot in enumerate(wrapper.slots)}
    for row, page in zip(rows, wrapper.pages):
        slot_ids = [slot_to_id[wrapper.slot_of(node)] for node in page.nodes()]
        yield row | {
            "numbers": slot_ids,
            "outline": _build_outline(wrapper) if row is rows[0] else None,
        }


def _flatten_field(rows: list[dict], field: str) -> list:
    return [element for row in rows for element in row[field] or ()]


def _with_host_counts(rows: list[dict]) -> Wrapper:
    wrapper = Wrapper(list(map(unpack, _flatten_field(rows, "trees"))))
    totals = {
        (total["slot"], total["key"]): total for total in _flatten_field(rows, "totals")
    }
    for slot_id, slot in enumerate(wrapper.slots):
        if total := totals.get((slot_id, SLOT_TOTAL_KEY)):
            slot.pages = total["pages"]
        for text in slot.pages_with:
            if total := totals.get((slot_id, text.key())):
                slot.pages_with[text] = total["pages"]
        for label in slot.totals:
            if total := totals.get((slot_id, hash_text(label, LABEL_SEED))):
                slot.totals[label] = LabelTotals(
                    *itemgetter(*LabelTotals._fields)(total)
                )
    return wrapper


def _weigh(rows: list[dict]) -> Iterator[dict]:
    weights = ContentFinder(_with_host_counts(rows)).weights.values()
    yield rows[0] | {
        "weights": [(slot_id, *weight) for slot_id, weight in enumerate(weights)]
    }


def _select_group_blocks(rows: list[dict]) -> Iterator[dict]:
    wrapper = _with_host_counts(rows)
    finder = ContentFinder(wrapper)
    for weight in _flatten_field(rows, "weights"):
        slot = wrapper.slots[weight.pop("slot")]
        finder.weights[slot] = SlotWeight(**weight)
    for tree, page, blocks in zip(
        _flatten_field(rows, "trees"), wrapper.pages, finder.main_blocks()
    ):
        block_to_index = {id(block): index for index, block in enumerate(page.blocks())}
        block_indices = [block_to_index[id(block)] for block in blocks]
        yield {"page": page_key(rows[0]["host"], tree), "blocks": block_indices}
