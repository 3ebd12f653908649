r"""Splits texts into the pre-tokens of the GPT-2 pattern without using a regular expression:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that encodes the limited lookahead the pattern needs. Each class defines a
transition function of a small finite automaton. Function composition is associative, so the states at all positions are
computed with a prefix scan over the whole array (Hillis and Steele, 1986). A lookup table keyed by state and class then
marks where each pre-token starts.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderstrata.llm import text_arrays as arrays

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# Suffixes that form a contraction after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. Whitespace followed by non-whitespace is LEADING_SPACE if it is U+0020, and LAST_BLANK otherwise.
LETTER, NUMBER, OTHER, BLANK, LEADING_SPACE, LAST_BLANK, QUOTE_OF_ONE, QUOTE_OF_TWO = (
    _CLASSES
) = range(8)
# Automaton states, named for what the current pre-token can still consume.
CLOSED, LETTERS, NUMBERS, OTHERS, BLANKS, AFTER_SPACE, ONE_MORE, TWO_MORE = _STATES = (
    range(8)
)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a pre-token."""
    if char_class == LETTER and state in (ONE_MORE, TWO_MORE):
        return (CLOSED if state == ONE_MORE else ONE_MORE), False
    if char_class in (QUOTE_OF_ONE, QUOTE_OF_TWO):
        if state in (OTHERS, AFTER_SPACE):
            return OTHERS, False
        return (ONE_MORE if char_class == QUOTE_OF_ONE else TWO_MORE), True
    if char_class in (LEADING_SPACE, LAST_BLANK):
        return (AFTER_SPACE if char_class == LEADING_SPACE else CLOSED), True
    next_state = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, BLANK: BLANKS}[
        char_class
    ]
    return next_state, state not in (next_state, AFTER_SPACE)


@cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign an id to every composition of transition functions, so that composition is a table lookup.

    For ``n`` below 8, function ``n`` is the constant function to state ``n``. Returns three lookup tables: class to
    function id, ``first << 8 | second`` to their composition, and ``state << 3 | class`` to whether a pre-token starts.
    """
    transitions = [
        tuple(_transition(state, char_class)[0] for state in _STATES)
        for char_class in _CLASSES
    ]
    functions = list(
        dict.fromkeys([*((state,) * len(_STATES) for state in _STATES), *transitions])
    )
    for first in functions:
        compositions = {
            tuple(second[state] for state in first) for second in transitions
        }
        functions += sorted(compositions.difference(functions))
    ids = {function: index for index, function in enumerate(functions)}
    composed = np.zeros((256, 256), np.uint8)
    for first, row in ids.items():
        composed[row, : len(functions)] = [
            ids[tuple(second[state] for state in first)] for second in functions
        ]
    is_start = np.array(
        [
            _transition(state, char_class)[1]
            for state in _STATES
            for char_class in _CLASSES
        ]
    )
    return (
        np.array([ids[function] for function in transitions], np.uint8),
        composed.ravel(),
        is_start,
    )


@cache
def _build_char_classes() -> np.ndarray:
    classes = np.where(
        arrays.unicode_table(pc.utf8_is_alpha), np.uint8(LETTER), np.uint8(OTHER)
    )
    classes[arrays.unicode_table(pc.utf8_is_numeric)] = NUMBER
    classes[arrays.code_points(WHITE_SPACE)] = BLANK
    return classes


def _apply_lookahead(
    codes: np.ndarray, base_classes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reclassify whitespace and apostrophes based on the characters that follow them within the same text."""
    classes = base_classes.copy()
    is_whitespace = base_classes == BLANK
    is_run_end = is_whitespace & ~np.roll(is_whitespace, -1)
    is_run_end[offsets[1:][np.diff(offsets) > 0] - 1] = False
    positions = np.flatnonzero(is_run_end)
    classes[positions] = np.where(
        codes[positions] == ord(" "), LEADING_SPACE, LAST_BLANK
    )

    quotes = np.flatnonzero(codes == ord("'"))
    remaining_chars = offsets[np.searchsorted(offsets, quotes, "right")] - quotes - 1
    for suffix in CONTRACTIONS:
        positions = quotes[remaining_chars >= len(suffix)]
        for distance, letter in enumerate(suffix, 1):
            positions = positions[codes[positions + distance] == ord(letter)]
        classes[positions] = QUOTE_OF_ONE if len(suffix) == 1 else QUOTE_OF_TWO
    return classes


def _starts(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    transitions, composed, is_start = _build_automaton()
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    functions = transitions.take(classes)
    functions[text_starts] = composed[CLOSED << 8 | functions[text_starts]]
    # The scan has converged once every prefix is a constant function, which takes two or three doublings.
    stride = 1
    while functions.max(initial=0) >= len(_STATES):
        functions[stride:] = composed.take(
            functions[:-stride].astype(np.uint16) << 8 | functions[stride:]
        )
        stride *= 2
    prev_states = np.roll(functions, 1)
    prev_states[text_starts] = CLOSED
    return np.flatnonzero(is_start.take(prev_states << 3 | classes))


@dataclass(frozen=True)
class Pretokens:
    """The pre-tokens of a text column. ``pieces`` holds their bytes, and ``offsets`` groups the pieces by text.

    ``edges`` are the offsets of the pieces into ``codes``, the concatenated code points of all texts.
    """

    pieces: pa.Array
    offsets: np.ndarray
    codes: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Pretokens":
        data, byte_offsets = arrays.flatten_bytes(texts)
        codes, char_byte_offsets = arrays.decode_utf8(data)
        offsets = np.searchsorted(char_byte_offsets, byte_offsets)
        starts = _starts(
            _apply_lookahead(codes, _build_char_classes().take(codes), offsets), offsets
        )
        edges = np.append(starts, len(codes))
        return cls(
            arrays.binary_array(data, char_byte_offsets[edges]),
            np.searchsorted(starts, offsets),
            codes,
            edges,
        )

    def firm_starts(self) -> np.ndarray:
        """Return whether each piece starts at a boundary determined solely by the two adjacent characters.

        These are safe split points: pre-tokenizing each side separately gives the same result as for the whole text.
        """
        before = self.codes[self.edges[:-1] - 1]
        after = self.codes[self.edges[:-1]]
        classes = _build_char_classes()
        return (
            (classes[before] != classes[after])
            & (classes[before] != BLANK)
            & (before != ord("'"))
        )
