"""SentencePiece encoding as a shortest path through a weighted transducer.

The model is compiled into three parts:

* a normaliser, which writes a space as the mark U+2581 and puts one before the text;
* piece arcs, one for every piece of the vocabulary, with prefixes kept so that
  a walk along the input stops as soon as no piece can follow;
* byte arcs, which spell a character that no piece covers as its UTF-8 bytes.

Composing them with an input gives a lattice whose states are (position, last
piece).  Weights are taken from the tropical semiring.  A model trained by pair
merging accepts exactly one cutting of every text, and a cutting is accepted if
and only if each two neighbouring pieces are what the merges make of their joined
text.  So a step from one piece to the next weighs zero if the merges keep the
two apart just there, and infinity otherwise.  The path of finite weight is the
shortest one, and each position has a single state of finite weight, so a
depth-first walk that closes the positions it has left in vain finds it in
linear time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import sentencepiece

SPACE_MARK = "▁"
# The state after a byte arc: merges never reach across it.
BYTES = -1
# A prefix of some piece that is no piece itself.
PREFIX = -2
MEMO_PAIRS = 1_000_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialised protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at : at + size]
            at += size


class PieceTransducer:
    """A compiled model; ``encode`` and ``decode`` work on whole texts.

    Only models made by pair merging with byte fallback, an identity normaliser
    and kept white space are accepted; others raise ValueError.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        parts = dict(_fields(model))
        trainer, normaliser = dict(_fields(parts[2])), dict(_fields(parts[3]))
        if trainer.get(3) != 2 or not trainer.get(35):
            raise ValueError("the model must use pair merging with byte fallback")
        if normaliser.get(2) or normaliser.get(4, 1):
            raise ValueError("the model must keep characters and white space as they are")
        self.lead = " " if normaliser.get(3, 1) else ""
        self.arcs: dict[str, int] = {}
        self.text: list[str] = []
        self.spelled: list[bytes] = []
        self.byte_ids = [0] * 256
        self.score: list[float] = []
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            self.text.append(piece)
            self.score.append(vocabulary.get_score(i))
            if vocabulary.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.spelled.append(bytes([value]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i):
                self.spelled.append(b"")
            else:
                self.spelled.append(piece.replace(SPACE_MARK, " ").encode())
                self.arcs[piece] = i
        for piece in list(self.arcs):
            for end in range(1, len(piece)):
                self.arcs.setdefault(piece[:end], PREFIX)
        self.joined = {piece[i : i + 2] for piece in self.arcs for i in range(len(piece) - 1)}
        self.apart: dict[tuple[int, int], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces that repeated merging of the best pair, leftmost first, makes of ``text``."""
        parts = list(text)
        while len(parts) > 1:
            best, where = None, -1
            for i in range(len(parts) - 1):
                piece = self.arcs.get(parts[i] + parts[i + 1], PREFIX)
                if piece >= 0 and (best is None or self.score[piece] > best):
                    best, where = self.score[piece], i
            if best is None:
                break
            parts[where : where + 2] = [parts[where] + parts[where + 1]]
        return parts

    def stays_apart(self, last: int, piece: int) -> bool:
        """Whether the weight of stepping from ``last`` to ``piece`` is zero."""
        key = (last, piece)
        known = self.apart.get(key)
        if known is None:
            before = [] if last == BYTES else [self.text[last]]
            known = self.merged("".join(before) + self.text[piece]) == [*before, self.text[piece]]
            if len(self.apart) >= MEMO_PAIRS:
                self.apart.clear()
            self.apart[key] = known
        return known

    def shortest_path(self, text: str) -> np.ndarray:
        """Ids of normalised ``text``: the path of finite weight through its lattice.

        Longer pieces are tried first.  A position from which no path leads on is
        never tried again, as it has but one state of finite weight.
        """
        arcs, apart, size = self.arcs, self.apart, len(text)
        start, state, path, closed = 0, BYTES, [], set()
        steps = None
        while start < size:
            if steps is None:
                steps, end = [], start + 1
                while end <= size and (piece := arcs.get(text[start:end])) is not None:
                    if piece >= 0:
                        steps.append((piece, end))
                    end += 1
                if not steps or steps[0][1] > start + 1:
                    steps.insert(0, (BYTES, start + 1))
            while steps:
                piece, end = steps.pop()
                if end in closed:
                    continue
                if piece == BYTES or (known := apart.get((state, piece))) or known is None and self.stays_apart(state, piece):
                    path.append((start, state, steps))
                    start, state, steps = end, piece, None
                    break
            else:
                closed.add(start)
                start, state, steps = path.pop()
        path.append((size, state, None))
        ids: list[int] = []
        for (start, _, _), (end, piece, _) in pairwise(path):
            if piece == BYTES:
                ids.extend(self.byte_ids[b] for b in text[start:end].encode())
            else:
                ids.append(piece)
        return np.array(ids, dtype="<i4")

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` as it stands, without the mark that the model puts before whole texts."""
        return self.shortest_path(text.replace(" ", SPACE_MARK))

    def parted(self, pair: str) -> bool:
        """Whether no piece holds these two characters side by side."""
        return pair.replace(" ", SPACE_MARK) not in self.joined

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` spell, without the mark put before it."""
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.lead and text.startswith(" ") else text
