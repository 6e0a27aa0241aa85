"""Split text blocks on ASCII whitespace and compute a 64-bit hash of each word."""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from ledgerflow.llm.packed_records import BYTE_MASKS
from ledgerflow.llm.text_blocks import TextBlock

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Sized so that a chunk of text stays in the CPU cache while its words are hashed.
HASH_CHUNK_BYTES = 256 << 10

# Words up to this size use vectorized hashing.
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """Word ``starts`` and ``sizes`` in the space-joined buffer ``spaced``, with per-text word offsets in ``bounds``."""

    spaced: bytes
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBlock) -> "Words":
        joined_text = b" ".join([b"", *texts.values(), b" " * 8])
        data = np.frombuffer(joined_text, np.uint8)
        whitespace_offsets = np.flatnonzero(
            (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
        )
        starts = whitespace_offsets[:-1] + 1
        sizes = whitespace_offsets[1:] - starts
        nonempty_indices = np.flatnonzero(sizes > 0)
        starts = starts.take(nonempty_indices)
        sizes = sizes.take(nonempty_indices)
        return cls(
            joined_text,
            starts,
            sizes,
            np.searchsorted(starts, texts.bounds + np.arange(len(texts.bounds))),
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per word. Short words are hashed eight bytes at a time, and longer ones with XXH3."""
        chunks = np.ndarray(len(self.spaced) - 8, "<u8", self.spaced, strides=(1,))
        hashes = _update_hashes(
            self.sizes.view(np.uint64) * HASH_MULTIPLIER,
            chunks[self.starts],
            self.sizes,
        )
        pending = np.flatnonzero(self.sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            bytes_left = self.sizes.take(pending) - offset
            hashes[pending] = _update_hashes(
                hashes.take(pending),
                chunks[self.starts.take(pending) + offset],
                bytes_left,
            )
            pending = pending.compress(bytes_left > 8)
        spans = zip(
            self.starts[pending].tolist(), self.sizes[pending].tolist(), strict=True
        )
        long_words = (self.spaced[start : start + size] for start, size in spans)
        hashes[pending] = np.fromiter(map(xxh3_64_intdigest, long_words), np.uint64)
        return hashes

    def take(self, indices: np.ndarray) -> TextBlock:
        """Copy the selected words into a TextBlock. ``indices`` must be in ascending order."""
        starts = self.starts[indices]
        return TextBlock.of([self.spaced]).spans(starts, starts + self.sizes[indices])


def mix_bits(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    out = np.multiply(values, HASH_MULTIPLIER, out=out)
    out ^= out >> 32
    return out


def _update_hashes(
    hashes: np.ndarray, chunks: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Mix up to eight more bytes of each word into its hash. Modifies ``hashes`` and ``chunks`` in place."""
    chunks &= BYTE_MASKS.take(sizes, mode="clip")
    hashes += chunks
    for _ in range(3):
        mix_bits(hashes, out=hashes)
    return hashes
