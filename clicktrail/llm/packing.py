"""Packing tokenised documents into training sequences."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

#: How byte-level BPE cuts a text before merging.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A string that is one token of its own, and its id.
SPECIAL = {"<|endoftext|>": 50256}

#: Tokens that a task keeps in open sequences before it closes them all.
OPEN_TOKENS = 1 << 23

#: Pieces that a task hands over at a time.
BATCH_PIECES = 2000

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
)


@lru_cache(maxsize=1)
def tokenizer(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class Packer:
    """Places pieces into open sequences so that the fill levels stay varied.

    ``levels[n]`` counts the open sequences that hold ``n`` tokens. A piece
    goes where the sum of the squared counts afterwards is least: evenly
    spread levels mean that almost any later piece finds a sequence it fills.
    """

    def __init__(self, size: int) -> None:
        self.size = size
        self.opened = 0
        self.clear()

    def clear(self) -> None:
        """Forget the open sequences."""
        self.levels = np.zeros(self.size + 1, np.int64)
        self.open: dict[int, list[int]] = {}

    def new(self) -> int:
        self.opened += 1
        return self.opened - 1

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of 1 to ``size`` tokens."""
        last = self.size - length
        old = self.levels[1 : last + 1]
        change = 2 * self.levels[length:] + 1  # of the sum: one more at the new level,
        change[-1] = 0  # where a full sequence doesn't count,
        change[1:] -= 2 * old - 1  # and one less at the old level
        change[1:][old == 0] = np.iinfo(np.int64).max
        level = int(last - np.argmin(change[::-1]))  # of equals, the fullest
        if level:
            sequence = self.open[level].pop()
            self.levels[level] -= 1
        else:
            sequence = self.new()
        if level + length < self.size:
            self.open.setdefault(level + length, []).append(sequence)
            self.levels[level + length] += 1
        return sequence, level


def _poured(pieces: list[Piece], size: int) -> Iterator[list[Piece]]:
    """Fill sequences one by one, cutting the piece at each end."""
    sequence, room = [], size
    for piece in pieces:
        while len(piece.ids) >= room:
            yield [*sequence, piece._replace(ids=piece.ids[:room])]
            piece = piece._replace(start=piece.start + room, ids=piece.ids[room:])
            sequence, room = [], size
        if len(piece.ids):
            sequence.append(piece)
            room -= len(piece.ids)
    if sequence:
        yield sequence


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECES.split(", ")]
    types = [*[pa.int64()] * 7, pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def pack_documents(
    docs: DataFrame, ranks_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Tokenise documents and pack them into sequences of ``size`` tokens.

    docs: any columns, among them ``doc_id`` and ``text``. Returns the pieces:
    ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` in that sequence, and the ``ids``.

    Every document ends with ``end_id``, so a null or empty text is that one
    token. A document of more than ``size`` tokens is cut: full sequences
    first, then the rest is placed like a short document. The vocabulary's
    special strings are one token in a text too. Repeated rows are packed again
    each time.

    Each task packs what it reads, so nothing is shuffled. Sequences still
    open at its end are poured together, cutting pieces, so that at most one of
    them is not full. The same is done whenever they hold ``OPEN_TOKENS``, which
    bounds what a task keeps in memory: documents that fit no open sequence,
    such as many of 0.7 times its size, would leave each one open.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(tokenizer(ranks_file).encode, allowed_special="all")
        packer = Packer(size)
        first = TaskContext.get().partitionId() << 40
        waiting: dict[int, list[Piece]] = {}
        held = 0
        rows: list[tuple] = []

        def close(sequence: int, pieces: list[Piece]) -> None:
            offset = 0
            for p in pieces:
                crc = zlib.crc32(p.ids.tobytes())
                rows.append((p.doc_id, p.start, len(p.ids), crc, p.doc_tokens, first + sequence, offset, p.ids.view("<i4")))
                offset += len(p.ids)

        def pour() -> None:
            for pieces in _poured([p for pieces in waiting.values() for p in pieces], size):
                close(packer.new(), pieces)
            packer.clear()
            waiting.clear()

        for read in batches:
            for doc_id, text in zip(read.column(0).to_pylist(), read.column(1), strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                for start in range(0, len(ids), size):
                    piece = Piece(doc_id, start, len(ids), ids[start : start + size])
                    sequence, level = packer.place(len(piece.ids))
                    waiting.setdefault(sequence, []).append(piece)
                    held += len(piece.ids)
                    if level + len(piece.ids) == size:
                        close(sequence, waiting.pop(sequence))
                        held -= size
                if held >= OPEN_TOKENS:
                    pour()
                    held = 0
                if len(rows) >= BATCH_PIECES:
                    yield _batch(rows)
                    rows.clear()
        pour()
        if rows:
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PIECES)


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
