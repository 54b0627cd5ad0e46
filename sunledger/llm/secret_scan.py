"""Detect credentials in text using regex patterns and token efficiency.

A BPE vocabulary encodes natural language and code in few tokens, but needs about one token per
one or two characters of a random string. A long run of key-like characters with few characters
per token is therefore a likely secret, regardless of format, unless it is a known type of
digest or identifier.
"""

import base64
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from sunledger.llm.batches import Batches, cached_on_worker, map_batches, split_batches
from sunledger.llm.columns import select_id_and_text
from sunledger.llm.vocabularies import broadcast_vocabulary

SECRETS_SCHEMA = "doc_id long, spans array<struct<kind string, start int, end int, chars_per_token double>>"


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose matches are secrets if ``group`` captures ``min_length`` or more characters."""

    pattern: str
    group: int = 0
    min_length: int = 0


# Known secret formats. Spans with the same start offset are listed in this order.
SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]{16,}"),
    "hex": SecretPattern(r"[0-9a-f]{24,}"),
}
RANDOM_KIND = "random"

# Allowlist of digests and identifiers that look random but are meant to be public.
_KNOWN_DIGEST = re.compile(
    r"""
      (?i: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56}     # MD5, SHA-1, SHA-224
         | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128}    # SHA-256, SHA-384, SHA-512
         | [0-9a-f]{8} (-[0-9a-f]{4}){3} -[0-9a-f]{12} )  # UUID
    | (md5|sha1|sha256|sha384|sha512) - [A-Za-z0-9+/]+=*  # subresource integrity
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                         # ULID
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                          # IPFS content id
    """,
    re.VERBOSE,
)
# One part of a path or of a snake_case or kebab-case name: a word, camelCase words or a number.
_NAME_PART = re.compile(r"([A-Z]+|[a-z]*+([A-Z][a-z]{2,}+)*+)[0-9]*")
_BARE_LETTERS = re.compile("[a-z]+|[A-Z]+")
_NAME_WORD = re.compile("[A-Z]?[a-z]{2,}|[A-Z]{2,}")
# Maximum total length of random-looking words in a name, since abbreviations also tokenise poorly.
_MAX_ABBREVIATED = 7

# Pre-tokenisation pattern that byte-level BPE vocabularies apply before merging.
_PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes superlinear time, so very long strings are encoded in chunks.
_CHUNK_CHARS = 1024


def find_secrets(
    docs: DataFrame,
    ranks_path: str,
    *,
    min_length: int = 20,
    max_chars_per_token: float = 1.8,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, as code point offsets sorted by start.

    Each pattern in :data:`SECRET_PATTERNS` contributes its leftmost, non-overlapping matches.
    Spans of kind ``random`` are added for runs of at least ``min_length`` base64 characters that
    those matches do not fully cover and that average fewer than ``max_chars_per_token``
    characters per token with the tiktoken ranks at ``ranks_path``.

    Texts are scanned without truncation or a shuffle. Duplicate rows and null ids are preserved,
    and empty input produces empty output. Null and empty texts have no spans. Other columns are
    ignored.
    """
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path)
    scan_fn = partial(_scan, ranks, min_length, max_chars_per_token)
    return map_batches(select_id_and_text(docs), scan_fn, SECRETS_SCHEMA)


def is_known_identifier(candidate: str, looks_random: Callable[[str], bool]) -> bool:
    """Return whether a string is a digest, or a name or path made of words, numbers and digests.

    A run of same-case letters has no such structure and is left to the token efficiency check.
    A name is also rejected if its random-looking words exceed a total length limit, whether as one
    long word or many short ones.
    """

    def is_name(segment: str) -> bool:
        parts = re.split("[_-]", segment)
        return all(_NAME_PART.fullmatch(part) for part in parts)

    if _KNOWN_DIGEST.fullmatch(candidate):
        return True
    if _BARE_LETTERS.fullmatch(candidate):
        return False
    segments = [
        segment
        for segment in candidate.split("/")
        if not _KNOWN_DIGEST.fullmatch(segment)
    ]
    if not all(map(is_name, segments)):
        return False
    words = _NAME_WORD.findall("/".join(segments))
    return sum(map(len, filter(looks_random, words))) <= _MAX_ABBREVIATED


def _load_encoding(rank_file: str) -> tiktoken.Encoding:
    lines = map(str.split, rank_file.strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "secret scan", pat_str=_PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _chars_per_token(encoding: tiktoken.Encoding, text: str) -> float:
    # Vocabularies contain few all-caps words, so lowercase them to avoid false positives.
    text = text.lower() if _BARE_LETTERS.fullmatch(text) else text
    chunks = (
        text[start : start + _CHUNK_CHARS]
        for start in range(0, len(text), _CHUNK_CHARS)
    )
    return len(text) / sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)


def _find_matches(
    texts: pa.StringArray, pattern: str
) -> Iterator[tuple[int, re.Match]]:
    """Yield each match with its row index, using Arrow to prefilter the texts."""
    regex = re.compile(pattern, re.ASCII)
    for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
        for match in regex.finditer(texts[row].as_py()):
            yield row, match


def _scan(
    ranks: Broadcast, min_length: int, max_chars_per_token: float, batches: Batches
) -> Iterator[Sequence]:
    encoding = cached_on_worker(_load_encoding, ranks.value)

    def looks_random(word: str) -> bool:
        return _chars_per_token(encoding, word) < max_chars_per_token

    for batch in split_batches(batches, "text"):
        texts = batch["text"]
        spans: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
        coverage_masks: dict[int, np.ndarray] = {}
        for kind, rule in SECRET_PATTERNS.items():
            for row, match in _find_matches(texts, rule.pattern):
                if len(match[rule.group]) >= rule.min_length:
                    spans[row].append((kind, *match.span(), None))
                    if row not in coverage_masks:
                        coverage_masks[row] = np.zeros(len(match.string), bool)
                    coverage_masks[row][slice(*match.span())] = True
        for row, match in _find_matches(
            texts, f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"
        ):
            is_covered = (
                row in coverage_masks
                and coverage_masks[row][slice(*match.span())].all()
            )
            if not is_covered and not is_known_identifier(match[0], looks_random):
                chars_per_token = _chars_per_token(encoding, match[0])
                if chars_per_token < max_chars_per_token:
                    spans[row].append((RANDOM_KIND, *match.span(), chars_per_token))
        yield batch["doc_id"], [
            sorted(row_spans, key=lambda span: span[1]) for row_spans in spans
        ]
