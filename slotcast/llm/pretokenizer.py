r"""Split texts into the slices (pre-tokens) that byte-level BPE encodes, without a regex.

The slices are the matches of ::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's lookahead, and each
class defines a transition function of a finite state machine. Function composition is associative,
so a parallel prefix scan computes the state at all positions at once.
"""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pyarrow as pa

from slotcast.llm.batches import SPACE, binary_array, flatten_strings

# Character classes. LAST_* is whitespace directly before non-whitespace, and QUOTE_* is an
# apostrophe that starts a one- or two-letter contraction.
CLASSES = LETTER, NUMBER, SYMBOL, WHITE, LAST_WHITE, LAST_SPACE, QUOTE_1, QUOTE_2 = (
    range(8)
)
# States: what the current slice contains, or how many letters of a contraction remain.
STATES = CLOSED, LETTERS, NUMBERS, SYMBOLS, WHITES, ONE_SPACE, NEEDS_1, NEEDS_2 = range(
    8
)

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Whitespace characters outside Unicode's separator categories.
CONTROL_WHITE_SPACE = "\t\n\v\f\r\x85"
# Code points of the letters and numbers added in Unicode 16. The tokenizer libraries support
# them, but Python's Unicode database may be older.
NEWER_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389
    1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C
    18CFF 1E5D0-1E5ED 1E5F0
"""
NEWER_NUMBERS = """
    10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA
"""


def _step(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a code point of ``char_class``, and whether it starts a new slice."""
    if state in (NEEDS_1, NEEDS_2):
        return (NEEDS_1 if state == NEEDS_2 else CLOSED), False
    if char_class in (LAST_WHITE, LAST_SPACE):
        return (ONE_SPACE if char_class == LAST_SPACE else CLOSED), True
    if char_class in (QUOTE_1, QUOTE_2) and state not in (SYMBOLS, ONE_SPACE):
        return (NEEDS_1 if char_class == QUOTE_1 else NEEDS_2), True
    next_state = {LETTER: LETTERS, NUMBER: NUMBERS, WHITE: WHITES}.get(
        char_class, SYMBOLS
    )
    return next_state, state not in (next_state, ONE_SPACE)


def _transition(char_class: int) -> tuple[int, ...]:
    """Return a class's transition function. Only letters can follow within a contraction."""
    return tuple(
        _step(state if char_class == LETTER or state < NEEDS_1 else CLOSED, char_class)[
            0
        ]
        for state in STATES
    )


def _build_class_table() -> np.ndarray:
    class_by_category = {"L": LETTER, "N": NUMBER, "Z": WHITE}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    major_categories = np.frombuffer("".join(categories).encode(), np.uint8)[::2]
    classes = np.full(len(major_categories), SYMBOL, np.uint8)
    for category, char_class in class_by_category.items():
        classes[major_categories == ord(category)] = char_class
    classes[list(map(ord, CONTROL_WHITE_SPACE))] = WHITE
    for char_class, ranges in ((LETTER, NEWER_LETTERS), (NUMBER, NEWER_NUMBERS)):
        for bounds in (hex_range.split("-") for hex_range in ranges.split()):
            classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = char_class
    return classes


class Pretokenizer:
    """Splits texts using a class table and a composition table of all reachable transitions.

    Transition functions are identified by index. The constant functions come first, so their
    index equals the state they return.
    """

    def __init__(self) -> None:
        steps = [_transition(char_class) for char_class in CLASSES]
        functions = list(
            dict.fromkeys([(state,) * len(STATES) for state in STATES] + steps)
        )
        for function in functions:
            compositions = (tuple(step[state] for state in function) for step in steps)
            functions.extend(
                f for f in dict.fromkeys(compositions) if f not in functions
            )
        function_ids = {function: index for index, function in enumerate(functions)}
        self._composed = np.array(
            [
                [function_ids[tuple(g[s] for s in f)] for g in functions]
                for f in functions
            ],
            np.uint8,
        )
        self._function_of = np.array([function_ids[step] for step in steps], np.uint8)
        self._opens = np.array(
            [
                [_step(state, char_class)[1] for char_class in CLASSES]
                for state in STATES
            ]
        )
        self._class_of = _build_class_table()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split UTF-8 texts into a ragged array of slices that cover every input byte."""
        data, offsets = flatten_strings(texts)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[offsets] = True
        is_lead = (data & 0xC0 != 0x80) | is_text_start[:-1]
        is_text_start = is_text_start[:-1][is_lead]
        classes = self._classify(data, is_lead, is_text_start)
        is_boundary = np.zeros(len(data), bool)
        is_boundary[is_lead] = self._opens.take(
            self._states_before(classes, is_text_start) * len(CLASSES) + classes
        )
        starts = np.flatnonzero(is_boundary)
        return binary_array(data, np.append(starts, len(data))), np.searchsorted(
            starts, offsets
        )

    def _classify(
        self, data: np.ndarray, is_lead: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Return each code point's character class. Lookahead never crosses a text boundary."""
        lead_bytes = data[is_lead]
        classes = self._class_of.take(lead_bytes)
        code_points = _decode_multibyte(data, np.flatnonzero(is_lead & (data >= 0x80)))
        classes[lead_bytes >= 0x80] = self._class_of.take(code_points, mode="clip")

        is_whitespace = classes == WHITE
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
        )
        classes[:-1] += is_last_whitespace
        classes[:-1] += is_last_whitespace & (lead_bytes[:-1] == SPACE)

        apostrophes = np.flatnonzero(lead_bytes == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < len(lead_bytes)]
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (lead_bytes[matches + i] == letter) & ~is_text_start[matches + i]
                ]
            classes[matches] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
        return classes

    def _states_before(
        self, classes: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Return the state before each code point, scanning until every function is constant."""
        functions = self._function_of.take(classes)
        functions[is_text_start] = self._composed[CLOSED, functions[is_text_start]]
        stride = 1
        while functions.max(initial=0) >= len(STATES):
            pairs = (
                functions[:-stride] * np.uint16(len(self._composed))
                + functions[stride:]
            )
            functions[stride:] = self._composed.take(pairs)
            stride *= 2
        states = np.roll(functions, 1)
        states[is_text_start] = CLOSED
        return states


def _decode_multibyte(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the two- to four-byte UTF-8 sequences at ``starts`` into code points."""
    lead_bytes = data[starts].astype(np.int32)
    lengths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0).astype(np.int32)
    code_points = lead_bytes & (0x7F >> lengths)
    for offset in (1, 2, 3):
        extended = code_points << 6 | data.take(starts + offset, mode="clip") & 0x3F
        code_points = np.where(offset < lengths, extended, code_points)
    return code_points
