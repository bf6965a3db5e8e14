"""Vectorised tokenisation and hashing of text batches, without a Python loop over the words."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tripwright.llm import ragged

# Character classes, ordered so that each token type can be defined by a minimum class.
LINE_BREAK, SPACE, SYMBOL, PUNCTUATION, DIGIT, UPPER, LETTER = range(7)

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the character class and lowercase form of every code point."""
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    char_classes = np.full(len(characters), SYMBOL, np.uint8)
    char_classes[np.strings.isalpha(characters)] = LETTER
    char_classes[np.strings.isupper(characters)] = UPPER
    char_classes[np.strings.isdigit(characters)] = DIGIT
    char_classes[np.strings.isspace(characters)] = SPACE
    char_classes[[ord(char) for char in ".,;:'\"()-"]] = PUNCTUATION
    char_classes[ord("\n")] = LINE_BREAK
    lowercase_table = np.arange(len(characters), dtype=np.uint32)
    uppercase_codes = np.flatnonzero(char_classes == UPPER)
    lowercase_table[uppercase_codes] = [
        ord(chr(code).lower()[0]) for code in uppercase_codes
    ]
    return char_classes, lowercase_table


@dataclass(frozen=True)
class Spans:
    """Character ranges in a :class:`TextBlock`, such as words or lines. ``bounds`` delimits each text's spans."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBlock:
    """A batch of texts concatenated as code points, each terminated by a newline."""

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )
        char_classes, lowercase_table = _build_character_tables()
        self.bounds = ragged.bounds_from_lengths(
            np.array([len(text) + 1 for text in strings])
        )
        self.kinds = char_classes.take(code_points)
        # Precompute polynomial prefix hashes so that any span can be hashed in constant time.
        terms = np.full(len(code_points), _BASE, np.uint64).cumprod()
        terms *= lowercase_table.take(code_points) + 1
        self._prefixes = np.zeros(len(code_points) + 1, np.uint64)
        terms.cumsum(out=self._prefixes[1:])
        terms.fill(_INVERSE_BASE)
        self._inverse_powers = terms.cumprod(out=terms)

    def runs(self, min_char_class: int) -> Spans:
        """Return the maximal runs of characters whose class is at least ``min_char_class``.

        ``SPACE`` gives lines, ``SYMBOL`` whitespace-delimited tokens, and ``DIGIT`` words without punctuation.
        """
        edges = np.flatnonzero(np.diff(self.kinds >= min_char_class, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, spans: Spans, max_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each lowercased span, optionally truncated to ``max_length`` characters."""
        ends = (
            spans.ends
            if max_length is None
            else np.minimum(spans.ends, spans.starts + max_length)
        )
        return mix64(
            (self._prefixes[ends] - self._prefixes[spans.starts])
            * self._inverse_powers[spans.starts]
        )


def hash_shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``length`` consecutive words, and return the hashes with their per-text bounds.

    A text with fewer words yields a single shingle, and a text without words yields none.
    """
    text_indices = ragged.parent_indices(bounds)
    # Zero-pad each text so that shingles never cross text boundaries.
    positions = np.arange(len(word_hashes)) + text_indices * length
    padded = np.zeros(len(word_hashes) + len(bounds) * length, np.uint64)
    padded[positions] = word_hashes
    rolling_hashes = padded[:-length].copy()
    for offset in range(1, length):
        rolling_hashes *= _BASE
        rolling_hashes += padded[offset : offset - length]
    counts = np.diff(bounds)
    counts = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    is_shingle_start = (
        np.arange(len(word_hashes)) < (bounds[:-1] + counts)[text_indices]
    )
    return mix64(
        rolling_hashes[positions[is_shingle_start]]
    ), ragged.bounds_from_lengths(counts)
