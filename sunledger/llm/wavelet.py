"""Token shard file format: a wavelet matrix with a document table.

A wavelet matrix ("The wavelet matrix", Information Systems 47, 2015) stores one bit plane per bit
of the token ids, most significant first. Each plane holds that bit of every token, and the tokens
are then stably sorted by it for the next plane. Rank and select queries map positions between
planes, so the same bits that store the tokens also serve as an index to count and locate them.

Layout, little-endian:

=========  ===========================================================================
header     magic, token, document and plane counts, directory byte size (``8sQQII``)
directory  zstd-compressed int64s: document ids, null flags, document lengths, then
           the popcounts and the compressed sizes of all blocks in all planes
blocks     65,536 bits each, zstd-compressed separately, so a lookup reads only a few
=========  ===========================================================================
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from sunledger.llm.batches import lengths_to_offsets

_MAGIC = b"WAVELET1"
_HEADER = struct.Struct("<8sQQII")
_BLOCK_SIZE = 1 << 16


def write_shard(
    out: BinaryIO, doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray
) -> None:
    """Write a shard from document ids, lengths and their concatenated unsigned ``tokens``."""
    n_planes = int(tokens.max(initial=1)).bit_length()
    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    frames, n_ones = [], []
    for shift in reversed(range(n_planes)):
        zeros, ones = [tokens[:0]], []
        for start in range(0, len(tokens), _BLOCK_SIZE):
            block = tokens[start : start + _BLOCK_SIZE]
            bits = (block & (1 << shift)) != 0
            zeros.append(block.compress(~bits))
            ones.append(block.compress(bits))
            frames.append(compress(np.packbits(bits)))
        n_ones += map(len, ones)
        tokens = np.concatenate(zeros + ones)
    parts = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        lengths,
        n_ones,
        list(map(len, frames)),
    )
    directory = compress(np.concatenate([np.asarray(part, "<i8") for part in parts]))
    out.write(_HEADER.pack(_MAGIC, len(tokens), len(doc_ids), n_planes, len(directory)))
    out.writelines([directory, *frames])


class ShardReader:
    """Lazy shard reader that loads only the header and directory until tokens are requested."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        header = file.read(_HEADER.size)
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise ValueError("Not a token shard")
        _, self.n_tokens, n_docs, self.n_planes, directory_bytes = _HEADER.unpack(
            header
        )
        directory = np.frombuffer(self._decompress(file.read(directory_bytes)), "<i8")
        ids, is_null, lengths = directory[: 3 * n_docs].reshape(3, n_docs)
        self.doc_ids = pa.array(ids, mask=is_null.astype(bool))
        self.doc_offsets = lengths_to_offsets(lengths)
        self._bounds = np.append(
            np.arange(0, self.n_tokens, _BLOCK_SIZE), self.n_tokens
        )
        self._n_blocks = len(self._bounds) - 1
        n_ones, sizes = directory[3 * n_docs :].reshape(
            2, self.n_planes, self._n_blocks
        )
        self._ones_before = np.array([lengths_to_offsets(plane) for plane in n_ones])
        self._n_zeros = self.n_tokens - self._ones_before[:, -1]
        self._frames = (
            _HEADER.size + directory_bytes + lengths_to_offsets(sizes.ravel())
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at ``positions``, which must all be within the shard."""
        tokens = np.zeros(len(positions), np.int64)
        for plane in range(self.n_planes):
            ranks, next_ranks = np.split(
                self._rank(plane, np.append(positions, positions + 1)), 2
            )
            bits = next_ranks - ranks
            tokens = tokens << 1 | bits
            positions = np.where(bits, self._n_zeros[plane] + ranks, positions - ranks)
        return tokens

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in the position range ``[start, stop)``."""
        low, high = self._descend(token, start, self.n_tokens if stop is None else stop)
        return int(high - low)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        positions = np.arange(*self._descend(token, 0, self.n_tokens))
        for plane, bit in reversed(list(self._path(token))):
            positions = self._select(plane, bit, positions - bit * self._n_zeros[plane])
        return positions

    def tokens(self) -> np.ndarray:
        """Decode all tokens in their original order by inverting each plane's sort, last first."""
        source = np.zeros(self.n_tokens, np.min_scalar_type((1 << self.n_planes) - 1))
        target = np.empty_like(source)
        for shift, plane in enumerate(reversed(range(self.n_planes))):
            zeros, ones = np.split(source, [self._n_zeros[plane]])
            ones |= 1 << shift
            ones_before = self._ones_before[plane]
            zeros_before = self._bounds - ones_before
            for block, bits in enumerate(self._read_blocks(plane, 0, self._n_blocks)):
                out = target[self._bounds[block] : self._bounds[block + 1]]
                out[np.flatnonzero(bits)] = ones[
                    ones_before[block] : ones_before[block + 1]
                ]
                out[np.flatnonzero(~bits)] = zeros[
                    zeros_before[block] : zeros_before[block + 1]
                ]
            source, target = target, source
        return source

    def _path(self, token: int) -> Iterator[tuple[int, int]]:
        """Yield ``(plane, bit)`` for each bit of ``token``, most significant first."""
        return (
            (plane, token >> (self.n_planes - 1 - plane) & 1)
            for plane in range(self.n_planes)
        )

    def _descend(self, token: int, start: int, stop: int) -> np.ndarray:
        """Map a token's occurrences in ``[start, stop)`` to their range in the final sort order."""
        if not 0 <= token < 1 << self.n_planes:
            return np.zeros(2, np.int64)
        bounds = np.array([start, stop])
        for plane, bit in self._path(token):
            ranks = self._rank(plane, bounds)
            bounds = self._n_zeros[plane] + ranks if bit else bounds - ranks
        return bounds

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position in ``plane``."""
        ranks = np.full(len(positions), self._ones_before[plane, -1])
        for block, indices in _group_indices_by_key(positions // _BLOCK_SIZE):
            if block < self._n_blocks:
                local_ranks = np.searchsorted(
                    self._places(plane, block, 1), positions[indices]
                )
                ranks[indices] = self._ones_before[plane, block] + local_ranks
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        prefix_counts = (
            self._ones_before[plane] if bit else self._bounds - self._ones_before[plane]
        )
        positions = np.empty_like(ranks)
        for block, indices in _group_indices_by_key(
            np.searchsorted(prefix_counts, ranks, "right") - 1
        ):
            positions[indices] = self._places(plane, block, bit)[
                ranks[indices] - prefix_counts[block]
            ]
        return positions

    def _places(self, plane: int, block: int, bit: int) -> np.ndarray:
        (bits,) = self._read_blocks(plane, block, block + 1)
        return self._bounds[block] + np.flatnonzero(bits == bit)

    def _read_blocks(
        self, plane: int, start_block: int, stop_block: int
    ) -> Iterator[np.ndarray]:
        offsets = self._frames[plane * self._n_blocks :][
            start_block : stop_block + 1
        ].tolist()
        self._file.seek(offsets[0])
        compressed = memoryview(self._file.read(offsets[-1] - offsets[0]))
        for block, start, end in zip(
            range(start_block, stop_block), offsets, offsets[1:]
        ):
            packed_bits = self._decompress(
                compressed[start - offsets[0] : end - offsets[0]]
            )
            n_bits = self._bounds[block + 1] - self._bounds[block]
            yield np.unpackbits(
                np.frombuffer(packed_bits, np.uint8), count=n_bits
            ).view(bool)


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))
