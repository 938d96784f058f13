"""Packing tokenized examples into fixed-length training sequences.

A sequence has room for so many tokens, segments and loss-bearing tokens at
once, so this is vector bin packing.  Each sequence is filled by the
dot-product heuristic: of the examples that still fit, take the one whose size
points most in the direction of the room that is left, each dimension weighted
by how much the waiting examples need of it.  When none fits whole, the largest
is cut to fill the gap.

Every task packs the rows it reads, block by block, and carries what does not
fill a sequence into its next block; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.tokens import word_tokenizer
from adfunnel.llm.words import pieces


@dataclass(frozen=True)
class Limits:
    """Room of one sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Consecutive ids of an example; those from ``loss_from`` on bear loss."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    loss_from: int

    def size(self) -> tuple[int, int, int]:
        return len(self.ids), 1, len(self.ids) - min(max(self.loss_from, 0), len(self.ids))

    def cut(self, tokens: int, loss_tokens: int) -> tuple[Piece, Piece]:
        """The longest beginning within the two limits, and the rest."""
        n = min(tokens, max(self.loss_from, 0) + loss_tokens, len(self.ids))
        rest = Piece(self.doc_id, self.doc_tokens, self.start + n, self.ids[n:], self.loss_from - n)
        return Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:n], self.loss_from), rest


class _Waiting:
    """Pieces to place, grouped by size; rows of ``sizes`` are the groups."""

    def __init__(self) -> None:
        self.groups: list[list[Piece]] = []
        self.rows: dict[tuple[int, int, int], int] = {}
        self.sizes = np.empty((0, 3))
        self.counts = np.empty(0)
        self.need = np.zeros(3)

    def add(self, piece: Piece) -> None:
        size = piece.size()
        row = self.rows.setdefault(size, len(self.groups))
        if row == len(self.groups):
            self.groups.append([])
            if row == len(self.sizes):
                self.sizes = np.concatenate([self.sizes, np.zeros((row + 64, 3))])
                self.counts = np.concatenate([self.counts, np.zeros(row + 64)])
            self.sizes[row] = size
        self.groups[row].append(piece)
        self.counts[row] += 1
        self.need += size

    def take(self, row: int) -> Piece:
        self.counts[row] -= 1
        self.need -= self.sizes[row]
        return self.groups[row].pop()

    def best(self, room: np.ndarray, limits: np.ndarray) -> int | None:
        """The group with the largest weighted dot product with the room, of those that fit."""
        scores = self.sizes @ (self.need / limits * room / limits / limits)
        scores[(self.counts == 0) | (self.sizes > room).any(axis=1)] = -1
        row = int(scores.argmax()) if len(scores) else 0
        return row if len(scores) and scores[row] >= 0 else None

    def largest(self) -> int | None:
        row = int((self.sizes[:, 0] * (self.counts > 0)).argmax()) if self.need[0] > 0 else -1
        return row if row >= 0 else None


def _fill(waiting: _Waiting, limits: Limits) -> list[Piece]:
    """One sequence, as full as the waiting pieces allow."""
    whole = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
    room, placed = whole.copy(), []
    while room[0] > 0 and room[1] > 0:
        row = waiting.best(room, whole)
        if row is not None:
            piece = waiting.take(row)
        else:
            row = waiting.largest()
            if row is None:
                break
            whole_piece = waiting.take(row)
            piece, rest = whole_piece.cut(int(room[0]), int(room[2]))
            if not len(piece.ids):
                waiting.add(whole_piece)
                break
            waiting.add(rest)
        placed.append(piece)
        room -= piece.size()
    return placed


def _in_powers_of_two(placed: list[Piece]) -> Iterator[list[Piece]]:
    """Cut a sequence that stayed short into sequences of powers of two, which need no padding."""
    left, placed = sum(len(p.ids) for p in placed), placed[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        part = []
        while room:
            piece, rest = placed.pop().cut(room, room)
            part.append(piece)
            room -= len(piece.ids)
            if len(rest.ids):
                placed.append(rest)
        yield part


SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_texts(
    docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), prompt: str | None = None
) -> DataFrame:
    """Pack the ``text`` of all ``docs`` into sequences; one row per piece of a document.

    A document's ids are those of its text and then ``end_id``; with ``prompt``,
    a column whose ids come first and bear no loss.  A row tells the piece's
    ``start`` in its document, its ``length``, its ``ids`` (little-endian
    unsigned 32-bit), the document's ``doc_tokens``, and its ``offset`` in
    sequence ``sequence_id``.  Sequences hold ``limits.tokens`` ids or, where
    too little is left, a power of two.

    Null and empty texts have the end id alone.  Repeated rows are packed once
    each.  Other columns are ignored; an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, waiting = word_tokenizer(tokenizer), _Waiting()
        sequence = TaskContext.get().partitionId() << 33

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for placed in sequences:
                offset = 0
                for p in placed:
                    out.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, sequence, offset))
                    offset += len(p.ids)
                sequence += 1
            types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

        for batch in pieces(batches, "text"):
            ids, first = coder.encode(batch.column("text"))
            before, at = coder.encode(batch.column("prompt")) if prompt else (ids[:0], np.zeros_like(first))
            for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                own = np.concatenate([before[at[k] : at[k + 1]], ids[first[k] : first[k + 1]], [end_id]]).astype("<u4")
                rest = Piece(doc_id, len(own), 0, own, int(at[k + 1] - at[k]))
                while len(rest.ids) > limits.tokens:
                    piece, rest = rest.cut(limits.tokens, limits.loss_tokens)
                    waiting.add(piece)
                waiting.add(rest)
            full = []
            while waiting.need[0] >= limits.tokens:
                placed = _fill(waiting, limits)
                if sum(len(p.ids) for p in placed) < limits.tokens:
                    full.extend(_in_powers_of_two(placed))
                else:
                    full.append(placed)
            kept, waiting_before = _Waiting(), waiting
            for piece in (p for group in waiting_before.groups for p in group):
                kept.add(Piece(piece.doc_id, piece.doc_tokens, piece.start, piece.ids.copy(), piece.loss_from))
            waiting = kept
            if full:
                yield rows(full)
        last = []
        while waiting.need[0] > 0:
            last.extend(_in_powers_of_two(_fill(waiting, limits)))
        if last:
            yield rows(last)

    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    columns += [F.col(prompt).cast("string").alias("prompt")] if prompt else []
    return docs.select(columns).mapInArrow(pack, SCHEMA)
