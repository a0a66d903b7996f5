"""Piece table: a text represented as a list of descriptors over immutable buffers (Crowley, 1998).

Splitting, inserting and reordering touch only the descriptors, so their cost is independent of text length.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self


class Piece(NamedTuple):
    """The byte range ``start:stop`` in one of a table's buffers."""

    buffer: int
    start: int
    stop: int


@dataclass(frozen=True)
class PieceTable:
    """An immutable text formed by concatenating ``pieces`` of UTF-8 ``buffers``."""

    buffers: tuple[bytes, ...]
    pieces: tuple[Piece, ...]

    @classmethod
    def of(cls, text: bytes, *extra_buffers: bytes) -> Self:
        """Create a table with ``text`` as a single piece of buffer 0. Pieces of ``extra_buffers`` can be inserted later."""
        return cls((text, *extra_buffers), (Piece(0, 0, len(text)),))

    def cut(self, index: int, offset: int) -> Self:
        """Split the piece at ``index`` in two at a byte ``offset`` in its buffer. Either part may be empty."""
        buffer, start, stop = self.pieces[index]
        if not start <= offset <= stop:
            raise ValueError(
                f"Position {offset} lies outside the piece {start}:{stop}."
            )
        parts = Piece(buffer, start, offset), Piece(buffer, offset, stop)
        return type(self)(
            self.buffers, (*self.pieces[:index], *parts, *self.pieces[index + 1 :])
        )

    def insert(self, index: int, piece: Piece) -> Self:
        return type(self)(
            self.buffers, (*self.pieces[:index], piece, *self.pieces[index:])
        )

    def take(self, indices: Sequence[int]) -> Self:
        """Return a table with the pieces at ``indices``, in that order."""
        return type(self)(self.buffers, tuple(self.pieces[index] for index in indices))

    def views(self) -> Iterator[memoryview]:
        return (
            memoryview(self.buffers[buffer])[start:stop]
            for buffer, start, stop in self.pieces
        )

    def sha256(self) -> str:
        """Compute the SHA-256 hex digest incrementally, without materializing the text."""
        digest = hashlib.sha256()
        for view in self.views():
            digest.update(view)
        return digest.hexdigest()

    def text(self) -> str:
        return b"".join(self.views()).decode()


def invert_permutation(permutation: Sequence[int]) -> list[int]:
    """Return the inverse permutation, which undoes ``take(permutation)`` when passed to ``take``."""
    return sorted(range(len(permutation)), key=permutation.__getitem__)
