"""Detect and redact secrets using regex patterns and randomness tests on long strings.

Implemented entirely with row-level Spark expressions, so rows are independent and no shuffle is
needed. Null or empty text has no spans and is left unchanged. Texts are scanned in full, in roughly
linear time regardless of how many secrets they contain. Input columns are preserved unless an
output column has the same name, and empty input produces empty output.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.expressions import (
    let,
    extract_matches,
    prefix_sums,
    text_or_empty,
    expand_struct,
)
from slotcast.llm.randomness import benjamini_hochberg_threshold, score_randomness

_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (f"{_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
_ENCODED_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_SINGLE_WORD_PATTERN = f"(?:[A-Z]?[a-z]++|[A-Z]++)(?!{_ENCODED_CHAR_PATTERN})"
# Matches a maximal run of 20 or more encoding characters, unless it looks like a single word.
CANDIDATE_PATTERN = f"(?<!{_ENCODED_CHAR_PATTERN})(?={_ENCODED_CHAR_PATTERN}{{20}})(?!{_SINGLE_WORD_PATTERN}){_ENCODED_CHAR_PATTERN}+"
RANDOM_KIND_PREFIX = "random_"
REDACTION_MARKER = "[REDACTED]"


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, whole_matches: bool = False
) -> DataFrame:
    """Add the ``spans`` of secrets in ``text``, as structs of ``kind``, ``start`` and ``end``.

    Positions are zero-based code point offsets, and ``end`` is exclusive. ``kind`` is a key of
    ``PATTERNS``, or ``random_<encoding>`` for strings flagged by the randomness tests. Spans may
    overlap. They are sorted by start, with ties broken by kind in the order above.

    An assignment's span covers only its value, which is the part to redact. With ``whole_matches``
    it starts at the keyword instead.
    """
    text = text_or_empty()
    pattern_spans = [
        _find_pattern_spans(text, order, kind, whole_matches)
        for order, kind in enumerate(PATTERNS)
    ]
    sorted_spans = F.sort_array(
        F.concat(*pattern_spans, _find_random_spans(text, false_discovery_rate))
    )
    fields = ("kind", "start", "end")
    spans = F.transform(
        sorted_spans, lambda span: F.struct(*(span[key].alias(key) for key in fields))
    )
    return expand_struct(docs, F.struct(spans.alias("spans")))


def redact(scanned_df: DataFrame, marker: str = REDACTION_MARKER) -> DataFrame:
    """Replace the ``spans`` in ``text`` with ``marker``, merging overlapping or adjacent spans."""
    starts = F.array_append(F.sort_array("spans.start"), F.length("text"))
    ends = F.array_prepend(F.sort_array("spans.end"), 0)

    def join_gaps(inputs: Column) -> Column:
        starts, ends = inputs["starts"], inputs["ends"]

        def extract_gap(i: Column) -> Column:
            # Slice UTF-32, since slicing UTF-8 would rescan the text from the start for every gap.
            # Prepend a byte order mark so the gap's first character is never mistaken for one.
            gap_bytes = F.substring(
                inputs["wide"], 4 * ends[i] + 1, 4 * (starts[i] - ends[i])
            )
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), gap_bytes), "UTF-32")

        last_index = F.size(starts) - 1
        gap_indices = F.sequence(F.lit(0), last_index)
        gap_indices = F.filter(
            gap_indices, lambda i: (ends[i] < starts[i]) | (i == 0) | (i == last_index)
        )
        return F.concat_ws(marker, F.transform(gap_indices, extract_gap))

    utf32_text = F.encode("text", "UTF-32")
    inputs = F.struct(
        starts.alias("starts"), ends.alias("ends"), utf32_text.alias("wide")
    )
    redacted_text = F.when(F.size("spans") > 0, let(inputs, join_gaps))
    return scanned_df.withColumn("text", redacted_text.otherwise(F.col("text")))


def _find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return each match's ``start``, ``end`` and the ``value`` of its trailing capture group."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        values = extract_matches(text, pattern, group) if group else matches
        matches_with_offsets = F.zip_with(
            F.arrays_zip(matches.alias("whole"), values.alias("value")),
            prefix_sums(segment_lengths),
            lambda match, end: F.struct(
                match["value"].alias("value"),
                (end - F.length(match["whole"])).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(matches) > 0, matches_with_offsets).otherwise(F.array())

    return let(extract_matches(text, pattern), add_offsets)


def _match_to_span(
    match: Column, order: int, kind: Column, whole_match: bool = True
) -> Column:
    start = match["start"] if whole_match else match["end"] - F.length(match["value"])
    return F.struct(
        start.alias("start"),
        F.lit(order).alias("order"),
        kind.alias("kind"),
        match["end"].alias("end"),
    )


def _find_pattern_spans(
    text: Column, order: int, kind: str, whole_match: bool
) -> Column:
    pattern, group, min_length = PATTERNS[kind]
    matches = F.filter(
        _find_matches(text, pattern, group),
        lambda match: F.length(match["value"]) >= min_length,
    )
    return F.transform(
        matches, lambda match: _match_to_span(match, order, F.lit(kind), whole_match)
    )


def _find_random_spans(text: Column, false_discovery_rate: float) -> Column:
    def to_span(match: Column) -> Column:
        kind = F.concat(F.lit(RANDOM_KIND_PREFIX), match["result"]["encoding"])
        return _match_to_span(match, len(PATTERNS), kind)

    def filter_significant(scored_matches: Column) -> Column:
        p_values = F.transform(scored_matches, lambda match: match["result"]["p_value"])
        return let(
            benjamini_hochberg_threshold(p_values, false_discovery_rate),
            lambda threshold: F.filter(
                scored_matches, lambda match: match["result"]["p_value"] <= threshold
            ),
        )

    scored_matches = F.transform(
        _find_matches(text, CANDIDATE_PATTERN),
        lambda match: match.withField("result", score_randomness(match["value"])),
    )
    return F.transform(let(scored_matches, filter_significant), to_span)
