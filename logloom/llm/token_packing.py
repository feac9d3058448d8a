"""Short storage of token sequences while they are sorted.

Frequent tokens take one byte, others two or three.  The bytes are kept apart by their
place in a token, so that a general compressor finds them alike.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

# Codes of one byte; the others tell the high byte of a token's rank, the last one that it follows.
SINGLE = 192
FOLLOWS = 255
LEVEL = 3


class TokenPacking:
    """Packs sequences of 16-bit ids; ``frequent`` lists ids from the most frequent on."""

    def __init__(self, frequent: Sequence[int]) -> None:
        first = np.array(frequent, np.uint16)
        self.ids = np.concatenate([first, np.setdiff1d(np.arange(1 << 16, dtype=np.uint16), first)])
        self.ranks = np.empty(1 << 16, np.uint16)
        self.ranks[self.ids] = np.arange(1 << 16)

    def pack(self, sequences: np.ndarray) -> list[bytes]:
        """Each row of ``sequences`` by itself."""
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        ranks = self.ranks[sequences]
        high = (ranks >> 8).astype(np.uint8)
        codes = np.where(ranks < SINGLE, ranks, np.minimum(SINGLE + (ranks >> 8), FOLLOWS)).astype(np.uint8)
        out = []
        for code, rank, top in zip(codes, ranks, high):
            low = rank[code >= SINGLE].astype(np.uint8)
            out.append(compress(code.tobytes() + low.tobytes() + top[code == FOLLOWS].tobytes()))
        return out

    def unpack(self, packed: bytes, length: int) -> np.ndarray:
        """The ``length`` ids of one packed sequence."""
        data = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
        ranks = data[:length].astype(np.uint16)
        longer, follows = np.flatnonzero(ranks >= SINGLE), np.flatnonzero(ranks == FOLLOWS)
        high = ranks - SINGLE
        high[follows] = data[length + len(longer) :]
        ranks[longer] = high[longer] << 8 | data[length : length + len(longer)]
        return self.ids[ranks]
