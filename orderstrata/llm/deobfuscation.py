"""Normalize leetspeak, spelled-out words, split words and elongated letters with a noisy-channel model.

Each character in a suspicious span has several candidates, each with a channel cost: keep it, substitute a lookalike
letter, or delete it. The Viterbi algorithm finds the path through this lattice that minimizes the sum of the channel
costs and the cost under a character language model. Costs are negative log probabilities.

The model conditions on the previous three letters within a word. All paths therefore converge after three consecutive
unambiguous letters, and only the spans between those points need decoding. Doubled letters and gaps are common, so on
their own they make a span suspicious only if deleting one makes the text clearly more probable under the model.
"""

import itertools
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderstrata.llm import text_arrays as arrays
from orderstrata.llm.tables import sanitize_utf8
from orderstrata.llm.tasks import Batches, Columns, slice_batches, map_batches
from orderstrata.llm.viterbi import (
    BOUNDARY_SYMBOL,
    HISTORY_LENGTH,
    EPSILON_SYMBOL,
    NUM_SYMBOLS,
    Lattices,
)

# Maps digits, symbols and Cyrillic or Greek homoglyphs to the letters they can represent.
CHAR_SUBSTITUTIONS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{
        "@": "a",
        "$": "s",
        "!": "il",
        "|": "li",
        "+": "t",
        "€": "e",
        "¢": "c",
        "*": "aeiou",
    },
    **{
        "а": "a",
        "е": "e",
        "і": "i",
        "о": "o",
        "р": "p",
        "с": "c",
        "у": "y",
        "х": "x",
        "α": "a",
        "ι": "i",
        "ο": "o",
    },
}
# Characters inserted between the letters of a word: punctuation, the soft hyphen and zero-width characters.
SEPARATOR_CHARS = ".-_*/\u00ad\u200b\u200c\u200d"

# Channel costs. Exclamation marks, runs of one symbol and non-leading digits are common, so they are cheap to keep.
SUBSTITUTION_COST = 1.5
DROP_SEPARATOR_COST = 1.0
DROP_STRETCHED_COST = 0.5
DROP_DOUBLED_COST = 4.0
DROP_WORD_GAP_COST = 6.0
KEEP_SYMBOL_COST = 8.0
KEEP_FOLLOWING_SYMBOL_COST = 4.0
KEEP_EMPHASIS_COST = 2.0
KEEP_REPEATED_SYMBOL_COST = 0.5
KEEP_SPELLING_GAP_COST = 2.5

# A doubled letter or gap is suspicious if deleting it saves this fraction of its channel cost, as savings accumulate.
SUSPICIOUS_RATIO = 0.5

_LETTER = 1
_LATIN = 2
_STAND_IN = 4
_FILLER = 8
_SEPARATOR = 16
_PADDING = "\n" * (HISTORY_LENGTH + 1)
# Sentinel output for a candidate that leaves its characters unchanged.
_KEEP_ORIGINAL = 0

# A gap is a run of separators that cannot represent letters. It is kept or dropped as a whole.
_GAP_PATTERN = f"[{re.escape(''.join(char for char in SEPARATOR_CHARS + ' ' if char not in CHAR_SUBSTITUTIONS))}]+"
_GLYPH_PATTERN = rf"(?:[^\W\d_]|[{re.escape(''.join(CHAR_SUBSTITUTIONS))}])"
_SPELLED_OUT_PATTERN = re.compile(
    f"(?<!{_GLYPH_PATTERN}){_GLYPH_PATTERN}(?:{_GAP_PATTERN}{_GLYPH_PATTERN}){{2,}}(?!{_GLYPH_PATTERN})"
)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables from code point to normalized lowercase form, and to that form's flags and model symbol."""
    normalized = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code in range(0x20000):
        folded = unicodedata.normalize("NFKC", chr(code)).lower()
        if len(folded) == 1 and ord(folded) != code:
            normalized[code] = ord(folded)
    is_letter = arrays.unicode_table(pc.utf8_is_alpha)
    latin_range = slice(ord("a"), ord("z") + 1)
    symbols = np.where(
        is_letter, 27 + normalized % (NUM_SYMBOLS - 27), BOUNDARY_SYMBOL
    ).astype(np.uint8)
    symbols[latin_range] = np.arange(1, 27)
    flags = is_letter.astype(np.uint8) * _LETTER
    flags[latin_range] |= _LATIN
    for flag, chars in (
        (_STAND_IN, "".join(CHAR_SUBSTITUTIONS)),
        (_FILLER, SEPARATOR_CHARS),
        (_SEPARATOR, SEPARATOR_CHARS + " "),
    ):
        flags[arrays.code_points(chars)] |= flag
    return normalized, flags[normalized], symbols[normalized]


def _flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, with padding around each, and the length of each text."""
    strings = texts.fill_null("").to_numpy(zero_copy_only=False)
    return arrays.code_points(_PADDING.join(["", *strings, ""])), np.fromiter(
        map(len, strings), np.int64, len(strings)
    )


class Deobfuscator:
    """Deobfuscates texts using a character 4-gram model, stored as the cost of each symbol given each history."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs

    @classmethod
    def fit(cls, docs: DataFrame) -> "Deobfuscator":
        """Fit the model from 4-gram counts. At most ``NUM_SYMBOLS ** 4`` are collected, regardless of corpus size."""
        ngram_counts = map_batches(
            docs.select(sanitize_utf8().alias("text")),
            _count_ngrams,
            "gram int, count long",
        )
        totals = ngram_counts.groupBy("gram").sum("count").toArrow()
        counts = np.zeros(NUM_SYMBOLS ** (HISTORY_LENGTH + 1), np.float32)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        return cls(
            -np.log(
                _smooth_witten_bell(
                    counts.reshape([NUM_SYMBOLS] * (HISTORY_LENGTH + 1))
                )
            ).ravel()
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text, in lowercase. Nulls become empty strings."""
        normalized, flags, _ = _tables()
        codes, lengths = _flatten_code_points(texts)
        codes = normalized.take(codes)
        context_starts, starts, ends, context_ends = _find_ambiguous_spans(
            codes, flags.take(codes), self._costs
        )
        decoded = codes.astype(np.int32)
        decoded[arrays.concat_ranges(starts, ends - starts)] = self._decode(
            codes, context_starts, starts, ends, context_ends
        )
        offsets = arrays.lengths_to_offsets(lengths + len(_PADDING))
        offsets -= np.searchsorted(np.flatnonzero(decoded == EPSILON_SYMBOL), offsets)
        text = decoded[decoded != EPSILON_SYMBOL].tobytes().decode("utf-32-le")
        return pa.array(
            [
                text[start + len(_PADDING) : end]
                for start, end in itertools.pairwise(offsets.tolist())
            ],
            pa.string(),
        )

    def _decode(
        self,
        codes: np.ndarray,
        context_starts: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        context_ends: np.ndarray,
    ) -> np.ndarray:
        """Decode each character in the spans to a code point, or to ``EPSILON_SYMBOL`` if it is deleted.

        Each span is isolated with its context by padding. Fewer than three context letters indicate a word boundary.
        """
        lengths = context_ends - context_starts
        offsets = arrays.lengths_to_offsets(lengths + len(_PADDING)) + len(_PADDING)
        padded = np.full(offsets[-1], ord(_PADDING[0]), np.uint32)
        padded[arrays.concat_ranges(offsets[:-1], lengths)] = codes[
            arrays.concat_ranges(context_starts, lengths)
        ]
        suffix_lengths = np.minimum(context_ends - ends + 1, HISTORY_LENGTH)
        lattices, outputs, widths = _build_lattices(
            padded,
            offsets[:-1] + starts - context_starts,
            ends - starts,
            suffix_lengths,
        )
        best_outputs = np.repeat(outputs[lattices.best_readings(self._costs)], widths)
        return np.where(
            best_outputs == _KEEP_ORIGINAL,
            codes[arrays.concat_ranges(starts, ends - starts)],
            best_outputs,
        )


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    counts = np.zeros(NUM_SYMBOLS ** (HISTORY_LENGTH + 1), np.int64)
    for batch in slice_batches(batches, "text"):
        symbols = (
            _tables()[2].take(_flatten_code_points(batch["text"])[0]).astype(np.int32)
        )
        history = symbols[:-HISTORY_LENGTH]
        for offset in range(1, HISTORY_LENGTH):
            next_symbols = symbols[offset : offset - HISTORY_LENGTH]
            history = (history * NUM_SYMBOLS + next_symbols) * (
                next_symbols != BOUNDARY_SYMBOL
            )
        np.add.at(counts, history * NUM_SYMBOLS + symbols[HISTORY_LENGTH:], 1)
    # Skip n-gram 0: a boundary following another boundary is not an observation.
    ngrams = np.flatnonzero(counts[1:]) + 1
    yield {"gram": ngrams, "count": counts[ngrams]}


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell interpolated probabilities for the last axis, conditioned on the other axes."""
    lower_order = (
        _smooth_witten_bell(counts.sum(axis=0))
        if counts.ndim > 1
        else np.float32(1 / NUM_SYMBOLS)
    )
    num_types = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1).astype(
        np.float32
    )
    return np.maximum(
        (counts + num_types * lower_order)
        / (counts.sum(axis=-1, keepdims=True) + num_types),
        np.float32(1e-12),
    )


def _build_lattices(
    codes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    suffix_lengths: np.ndarray,
) -> tuple[Lattices, np.ndarray, np.ndarray]:
    """Return the span lattices, the output of each candidate, and the number of span characters each step covers.

    Each character or gap is one step, which can be kept, replaced with a letter or deleted. The final steps are the
    ``suffix_lengths`` characters after the span, which can only be kept.
    """
    _, flags, symbols = _tables()
    widths = np.zeros(len(codes), np.int32)
    widths[arrays.concat_ranges(starts, lengths)] = 1
    in_gap = (widths > 0) & (flags.take(codes) & (_SEPARATOR | _STAND_IN) == _SEPARATOR)
    gap_starts, gap_ends = arrays.find_true_runs(in_gap, np.array([0, len(codes)]))
    widths[gap_starts] = gap_ends - gap_starts
    positions = arrays.concat_ranges(starts, lengths + suffix_lengths)
    positions = positions[~(in_gap[positions] & in_gap[positions - 1])]

    # One row per step and one column per candidate. Unavailable candidates have infinite cost.
    outputs = np.full(
        (len(positions), max(map(len, CHAR_SUBSTITUTIONS.values())) + 2),
        _KEEP_ORIGINAL,
        np.int8,
    )
    substitution_steps = np.flatnonzero(flags.take(codes[positions]) & _STAND_IN)
    for char, letters in CHAR_SUBSTITUTIONS.items():
        outputs[
            substitution_steps[codes[positions[substitution_steps]] == ord(char)],
            1 : len(letters) + 1,
        ] = arrays.code_points(letters)
    outputs[:, -1] = EPSILON_SYMBOL
    costs = np.where(
        outputs == _KEEP_ORIGINAL, np.float32(np.inf), np.float32(SUBSTITUTION_COST)
    )
    costs[:, 0], costs[:, -1] = _character_costs(codes, positions)
    costs[in_gap[positions], 0], costs[in_gap[positions], -1] = _gap_costs(
        codes, gap_starts, gap_ends - gap_starts
    )
    costs[widths[positions] == 0, 0], costs[widths[positions] == 0, 1:] = 0.0, np.inf

    is_valid = np.isfinite(costs)
    counts = np.count_nonzero(is_valid, axis=1)
    outputs = outputs[is_valid]
    output_symbols = symbols.take(
        np.where(
            outputs == _KEEP_ORIGINAL, np.repeat(codes[positions], counts), outputs
        )
    ).astype(np.int8)
    output_symbols[outputs == EPSILON_SYMBOL] = EPSILON_SYMBOL
    histories = sum(
        symbols.take(codes[starts - lag - 1]).astype(np.int32) * NUM_SYMBOLS**lag
        for lag in range(HISTORY_LENGTH)
    )
    step_offsets = np.append(np.searchsorted(positions, starts), len(positions))
    return (
        Lattices(
            histories,
            step_offsets,
            arrays.lengths_to_offsets(counts),
            output_symbols,
            costs[is_valid],
        ),
        outputs,
        widths[positions],
    )


def _character_costs(
    codes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the channel costs of keeping and of dropping the character at each position."""
    code = codes[positions]
    flags = _tables()[1].take(codes[positions])
    previous_flags = _tables()[1].take(codes[positions - 1])
    equals_previous = code == codes[positions - 1]
    equals_next = code == codes[positions + 1]
    is_emphasis = (code == ord("!")) | (equals_next & (code == codes[positions + 2]))
    keep_costs = np.select(
        [
            flags & _STAND_IN == 0,
            equals_previous,
            is_emphasis,
            previous_flags & _STAND_IN > 0,
        ],
        [
            0.0,
            KEEP_REPEATED_SYMBOL_COST,
            KEEP_EMPHASIS_COST,
            KEEP_FOLLOWING_SYMBOL_COST,
        ],
        KEEP_SYMBOL_COST,
    )
    drop_costs = np.select(
        [
            equals_previous & (equals_next | (code == codes[positions - 2])),
            equals_previous,
            (flags & _FILLER > 0) & ~equals_next,
        ],
        [DROP_STRETCHED_COST, DROP_DOUBLED_COST, DROP_SEPARATOR_COST],
        np.inf,
    )
    return keep_costs, drop_costs


def _gap_costs(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the channel costs of keeping and of dropping each gap."""
    is_spelled_out = np.zeros(len(codes), bool)
    for match in _SPELLED_OUT_PATTERN.finditer(codes.tobytes().decode("utf-32-le")):
        is_spelled_out[match.start() : match.end()] = True
    is_in_word = is_spelled_out[starts] | (
        (lengths == 1) & (_tables()[1].take(codes[starts]) & _FILLER > 0)
    )
    previous_gap_codes = codes.take(
        arrays.concat_ranges(starts - lengths - 1, lengths), mode="clip"
    )
    is_same = codes[arrays.concat_ranges(starts, lengths)] == previous_gap_codes
    is_repeated_gap = np.logical_and.reduceat(
        is_same, arrays.lengths_to_offsets(lengths)[:-1]
    )
    keep_costs = np.where(is_in_word & is_repeated_gap, KEEP_SPELLING_GAP_COST, 0.0)
    return keep_costs, np.where(is_in_word, DROP_SEPARATOR_COST, DROP_WORD_GAP_COST)


def _deletion_gains(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the reduction in language model cost from deleting each of the given letters or gaps."""
    history = np.zeros(len(starts), np.int32)
    for lag in range(HISTORY_LENGTH, 0, -1):
        symbol = symbols.take(starts - lag)
        history = (history * NUM_SYMBOLS + symbol) * (symbol != BOUNDARY_SYMBOL)

    def compute_path_cost(history: np.ndarray, path: list[np.ndarray]) -> np.ndarray:
        total = np.zeros(len(starts), np.float32)
        for symbol in path:
            ngram = history * NUM_SYMBOLS + symbol
            total += costs.take(ngram) * (ngram > 0)
            history = ngram % NUM_SYMBOLS**HISTORY_LENGTH * (symbol != BOUNDARY_SYMBOL)
        return total

    suffix = [symbols.take(ends + offset) for offset in range(HISTORY_LENGTH)]
    return compute_path_cost(
        history, [symbols.take(starts), *suffix]
    ) - compute_path_cost(history, suffix)


def _find_ambiguous_positions(
    codes: np.ndarray, flags: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions with multiple candidates, and whether each is suspicious enough to require decoding.

    Padding lets every check safely index past either end of a text.
    """
    is_letter = flags & _LETTER > 0
    is_glyph = flags & (_LETTER | _STAND_IN) > 0
    symbols = _tables()[2].take(codes)
    bounds = np.array([0, len(codes)])
    ambiguous = is_letter & (codes == np.roll(codes, 1))
    suspicious = np.zeros(len(codes), bool)

    indices = np.flatnonzero(ambiguous)
    is_stretched = (
        ambiguous[indices - 2]
        | ambiguous[indices - 1]
        | ambiguous[indices + 1]
        | ambiguous[indices + 2]
    )
    suspicious[indices] = is_stretched | (
        _deletion_gains(symbols, indices, indices + 1, costs)
        > SUSPICIOUS_RATIO * DROP_DOUBLED_COST
    )

    starts, ends = arrays.find_true_runs(flags & _STAND_IN > 0, bounds)
    in_word = (flags[starts - 1] | flags[ends]) & _LATIN > 0
    suspicious[arrays.concat_ranges(starts[in_word], (ends - starts)[in_word])] = True
    is_word_char = is_letter | suspicious

    indices = np.flatnonzero(flags & _FILLER > 0)
    suspicious[indices[is_letter[indices - 1] & is_letter[indices + 1]]] = True

    starts, ends = arrays.find_true_runs(
        flags & (_SEPARATOR | _STAND_IN) == _SEPARATOR, bounds
    )
    between_single_glyphs = (
        is_glyph[starts - 1]
        & ~is_glyph[starts - 2]
        & is_glyph[ends]
        & ~is_glyph[ends + 1]
    )
    indices = np.flatnonzero(
        between_single_glyphs[:-1]
        & between_single_glyphs[1:]
        & (ends[:-1] + 1 == starts[1:])
    )
    suspicious[
        arrays.concat_ranges(
            starts[indices] - 1, ends[indices + 1] - starts[indices] + 2
        )
    ] = True

    between_words = is_word_char[starts - 1] & is_word_char[ends]
    starts = starts[between_words]
    ends = ends[between_words]
    ambiguous[arrays.concat_ranges(starts, ends - starts)] = True
    suspicious[
        starts[
            _deletion_gains(symbols, starts, ends, costs)
            > SUSPICIOUS_RATIO * DROP_WORD_GAP_COST
        ]
    ] = True

    indices = np.flatnonzero(ambiguous | suspicious)
    return indices, suspicious[indices]


def _find_ambiguous_spans(
    codes: np.ndarray, flags: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the context start, span start, span end and context end of each span that needs decoding."""
    positions, is_suspicious = _find_ambiguous_positions(codes, flags, costs)
    context_starts = positions.copy()
    context_ends = positions + 1
    for _ in range(HISTORY_LENGTH):
        context_starts -= flags[context_starts - 1] & _LETTER
        context_ends += flags[context_ends] & _LETTER
    is_span_start = np.ones(len(positions), bool)
    is_span_start[1:] = positions[1:] > context_ends[:-1]
    first_idx = np.flatnonzero(is_span_start)
    last_idx = np.flatnonzero(np.roll(is_span_start, -1))
    needs_decoding = np.logical_or.reduceat(is_suspicious, first_idx)
    first_idx = first_idx[needs_decoding]
    last_idx = last_idx[needs_decoding]
    return (
        context_starts[first_idx],
        positions[first_idx],
        positions[last_idx] + 1,
        context_ends[last_idx],
    )
