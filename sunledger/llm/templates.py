"""Normalise texts into templates with typed placeholders for numbers, names and units.

"Tom drives 60 km" and "Mary Ann drives 2.5 miles" both become ``<name> drives <number> <unit>``.
Each token is a 64-bit integer: a hash of its case-folded text, with its kind in the lowest bits.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from sunledger.llm.batches import (
    CachedWordEncoder,
    flat,
    cached_on_worker,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
)

WORD, FUNCTION_WORD, NUMBER, NAME, UNIT = range(5)
KIND_BITS = 0b0111
_CLOSED_BIT = (
    0b1000  # Trailing punctuation: the next token is not part of the same name.
)
_HASH_BITS = (1 << 63) - 16
_MULTIPLIER = 0x9E3779B97F4A7C15

# English stop words: never treated as names at the start of a sentence or as units after a number.
_FUNCTION_WORDS = """
    a about after all also an and answer are as assume at be because before both but by calculate
    can compute consider determine did do does during each every explain find for from given had
    has have he her his how if in is it its later let more next no not now of on or question she
    since so solve some suppose than that the their then there these they this those to was we
    were what when where which while who why will with would you
"""
# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice thrice
"""
# Units of length, mass, volume, time, currency and ratio: abbreviations, then full names.
_UNIT_SIGNS = "mm cm km ft yd mi mph kph mg kg lb lbs oz ml gal sec min hr hrs usd eur $ € £ ¥ % °"
_UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot
    feet yard mile milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre
    cup pint gallon second minute hour day week month year cent dollar euro yen percent degree
"""
_KINDS = {
    **dict.fromkeys(_FUNCTION_WORDS.split(), FUNCTION_WORD),
    **dict.fromkeys(_NUMBER_WORDS.split(), NUMBER),
    **dict.fromkeys(_UNIT_SIGNS.split(), UNIT),
    **{name + plural: UNIT for name in _UNIT_NAMES.split() for plural in ("", "s")},
}

_UNSPACED_SCRIPTS = "\u3040-\u30ff\u3400-\u9fff"
_TOKEN = re.compile(
    rf"""
      [^\W\d_{_UNSPACED_SCRIPTS}]+
    | \d+ (?: [.,/]\d+ )*
    | [{_UNSPACED_SCRIPTS}]                               # kana and Han, one by one
    | [$€£¥](?=\d) | (?<=\d)[$€£¥%°] | \A[$€£¥%°]\Z       # a sign by a number or on its own
    """,
    re.VERBOSE,
)


class Windows(NamedTuple):
    """Sliding windows of ``width`` tokens over a batch of texts."""

    tokens: np.ndarray
    text_offsets: np.ndarray
    width: int
    # Start index and hash of each window, including windows that cross a text boundary.
    starts: np.ndarray
    hashes: np.ndarray

    def only(self, selection: np.ndarray) -> "Windows":
        """Select windows by boolean mask or index array."""
        return self._replace(
            starts=self.starts[selection], hashes=self.hashes[selection]
        )

    def per_text(self) -> pa.ListArray:
        """Return the windows within each text as ``(position, hash, tokens)`` structs."""
        starts = self.starts
        text_indices = np.searchsorted(self.text_offsets, starts, "right") - 1
        in_bounds = starts + self.width <= self.text_offsets[text_indices + 1]
        starts = starts[in_bounds]
        text_indices = text_indices[in_bounds]
        tokens = self.tokens[starts[:, None] + np.arange(self.width)]
        windows = pa.StructArray.from_arrays(
            [
                pa.array(starts - self.text_offsets[text_indices], pa.int32()),
                pa.array(self.hashes[in_bounds].view(np.int64)),
                to_list_array(tokens.ravel(), np.arange(len(starts) + 1) * self.width),
            ],
            ["position", "hash", "tokens"],
        )
        return to_list_array(
            windows,
            lengths_to_offsets(
                np.bincount(text_indices, minlength=len(self.text_offsets) - 1)
            ),
        )


def template_windows(
    texts: pa.StringArray, width: int
) -> tuple[Windows, Windows, np.ndarray]:
    """Return the strictly and loosely hashed template windows and their literal word counts.

    A window that is more than half placeholders is too generic to match on its own. Its strict
    hash uses the token values, so it only matches verbatim, while its loose hash uses the
    placeholders. For all other windows, both hashes use the placeholders.
    """
    tokens, offsets = template_tokens(texts)
    kinds = tokens & KIND_BITS
    is_placeholder = kinds >= NUMBER
    values = (tokens & _HASH_BITS).view(np.uint64)
    masked = np.where(is_placeholder, kinds.view(np.uint64), values)
    n_windows = max(len(tokens) - width + 1, 0)
    hashes = _hash_rows([masked[k : k + n_windows] for k in range(width)])
    placeholder_cumsum = lengths_to_offsets(is_placeholder)
    n_placeholders = placeholder_cumsum[width:] - placeholder_cumsum[:n_windows]
    generic_starts = np.flatnonzero(n_placeholders > width // 2)
    loose = Windows(tokens, offsets, width, np.arange(n_windows), hashes)
    strict = loose._replace(hashes=hashes.copy())
    strict.hashes[generic_starts] = _hash_rows(
        [values[generic_starts + k] for k in range(width)]
    )
    return strict, loose, width - n_placeholders


def verbatim_windows(
    texts: pa.StringArray, widths: Iterable[int] | None
) -> Iterator[Windows]:
    """Yield all token windows of each width, or one window per text if ``widths`` is None.

    Token kinds are dropped and tokens are never merged, so hashes do not depend on case or context.
    """
    tokens, offsets = flat(cached_on_worker(CachedWordEncoder, _tokenise_words)(texts))
    tokens, lengths = tokens & _HASH_BITS, np.diff(offsets)
    # Polynomial rolling hash: prefix sums make the cost per window independent of its width.
    powers, inverses = (
        np.cumprod(np.full(len(tokens), pow(_MULTIPLIER, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(tokens.view(np.uint64) * powers))
    for width in np.unique(lengths[lengths > 0]) if widths is None else widths:
        full_text_starts = offsets[:-1][lengths == width]
        starts = (
            full_text_starts if widths is None else np.arange(len(tokens) - width + 1)
        )
        hashes = _hash_rows(
            [(prefix_sums[starts + width] - prefix_sums[starts]) * inverses[starts]]
        )
        yield Windows(tokens, offsets, width, starts, hashes)


def concat_windows(window_sets: Iterable[Windows], n_texts: int) -> pa.ListArray:
    """Concatenate one or more sets of windows into a single list per text."""
    arrays = [window_set.per_text() for window_set in window_sets]
    text_indices = np.concatenate(
        [parent_indices(array.offsets.to_numpy()) for array in arrays]
    )
    windows = pa.concat_arrays([array.flatten() for array in arrays])
    counts = np.bincount(text_indices, minlength=n_texts)
    return to_list_array(
        windows.take(np.argsort(text_indices, kind="stable")),
        lengths_to_offsets(counts),
    )


def template_tokens(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened template tokens and the offset of each text.

    A plain word directly after a number is treated as its unit, as in "5 apples". Adjacent
    placeholders of the same kind, as in "Mary Ann" or "twenty five", are merged into one token.
    """
    tokens, offsets = flat(cached_on_worker(CachedWordEncoder, _tokenise_words)(texts))
    kinds = tokens & KIND_BITS
    text_indices = parent_indices(offsets)
    continues_phrase = (tokens[:-1] & _CLOSED_BIT == 0) & (
        text_indices[:-1] == text_indices[1:]
    )
    kinds[1:][continues_phrase & (kinds[:-1] == NUMBER) & (kinds[1:] == WORD)] = UNIT
    is_start = np.ones(len(tokens), bool)
    is_start[1:] = ~(
        continues_phrase & (kinds[:-1] == kinds[1:]) & (kinds[1:] >= NUMBER)
    )
    starts = np.flatnonzero(is_start)
    values = np.add.reduceat(tokens & _HASH_BITS, starts) & _HASH_BITS
    return values | kinds[starts], np.searchsorted(starts, offsets)


def _hash_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Compute a well-mixed hash of each row that depends on the column order."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column
        hashes *= np.uint64(_MULTIPLIER)
    return hashes ^ (hashes >> np.uint64(32))


def _tokenise_words(words: list[str]) -> pa.ListArray:
    tokens, offsets = [], [0]
    for word in words:
        word = word if word.isascii() else unicodedata.normalize("NFKC", word)
        parts = _TOKEN.findall(word)
        for part in parts:
            casefolded = part.casefold()
            if casefolded in _KINDS:
                kind = _KINDS[casefolded]
            elif part[0].isdigit():
                kind = NUMBER
            else:
                kind = NAME if part[0].isupper() and not part.isupper() else WORD
            tokens.append(
                xxhash.xxh3_64_intdigest(casefolded.encode()) & _HASH_BITS | kind
            )
        if parts and not word.endswith(parts[-1]):
            tokens[-1] |= _CLOSED_BIT
        offsets.append(len(tokens))
    return to_list_array(pa.array(tokens, pa.int64()), offsets)
