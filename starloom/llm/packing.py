"""Harmonic packing of documents into training sequences of a fixed length.

A length belongs to class m when m pieces of it, but not m + 1, fit into a
sequence.  Each class fills its own sequences with exactly m pieces, so a
worker decides about its documents alone, in one pass and with small memory.

Large lengths would waste much of a sequence in this way.  They are therefore
cut to the exact size of a class (a half, a third, ... of a sequence), until the
rest is short enough for its class to be nearly full.  What a worker has left in
unfinished sequences at its end is cut to fill whole sequences, and the very
last tokens go to sequences whose lengths are powers of two, which need no
padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text_arrays import text_slices
from starloom.llm.token_ids import text_encoder

CAPACITY = 2048
END_ID = 1
UNCUT_SHARE = 8
"""A rest of at most this part of a sequence is never cut to a class size."""

_SEQUENCE_BITS = 33
_PIECE = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def class_cuts(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """How a document of ``length`` tokens is cut: (class, tokens) for each piece, in order."""
    cuts = [(1, capacity)] * (length // capacity)
    rest = length % capacity
    while rest * UNCUT_SHARE > capacity:
        pieces = -(-capacity // rest)
        size = capacity // pieces
        cuts.append((pieces, size))
        rest -= size
    if rest:
        cuts.append((capacity // rest, rest))
    return cuts


class Packer:
    """Packs one worker's documents; pieces are (document row, start, length)."""

    def __init__(self, capacity: int = CAPACITY):
        self.capacity = capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.sequences = 0

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        at = 0
        for piece in pieces:
            yield (*piece, self.sequences, at)
            at += piece[2]
        self.sequences += 1

    def add(self, doc, length: int) -> Iterator[tuple]:
        """Put a document's pieces into their classes; yield those of sequences that are now full."""
        start = 0
        for count, size in class_cuts(length, self.capacity):
            waiting = self.open[count]
            waiting.append((doc, start, size))
            start += size
            if len(waiting) == count:
                yield from self._close(self.open.pop(count))

    def finish(self) -> Iterator[tuple]:
        """Cut what is left into whole sequences and then into powers of two."""
        left = [piece for count in sorted(self.open) for piece in self.open[count]]
        total = sum(piece[2] for piece in left)
        sizes = [self.capacity] * (total // self.capacity)
        sizes += [1 << bit for bit in range(self.capacity.bit_length(), -1, -1) if (total % self.capacity) >> bit & 1]
        self.open.clear()
        left.reverse()
        for room in sizes:
            pieces = []
            while room:
                doc, start, length = left.pop()
                taken = min(room, length)
                pieces.append((doc, start, taken))
                if taken < length:
                    left.append((doc, start + taken, length - taken))
                room -= taken
            yield from self._close(pieces)


def pack_documents(docs: DataFrame, tokenizer: str, *, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Every document's tokens as pieces of sequences of at most ``capacity`` tokens.

    ``docs`` has doc_id and text; other columns are ignored.  A null or empty
    text gives its end id alone.  One row per piece: doc_id, start (the
    document's ids before it), length, ids (little-endian unsigned 32-bit),
    doc_tokens (all the document's ids), sequence_id and offset (the piece's
    place there).  Rows with equal doc_id are packed as separate documents.
    There is no shuffle; a task repeated after a failure packs alike.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = text_encoder(tokenizer, end_id), Packer(capacity)
        first = TaskContext.get().partitionId() << _SEQUENCE_BITS

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            cells = [
                (doc_id, start, size, ids[4 * start : 4 * (start + size)], len(ids) // 4, first + sequence, at)
                for (doc_id, ids), start, size, sequence, at in pieces
            ]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            columns = zip(*cells, strict=True) if cells else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                ids, starts = encoder.encode(batch.column(1)[a:b])
                done = []
                for i, doc_id in enumerate(batch.column(0)[a:b].to_pylist()):
                    own = ids[starts[i] : starts[i + 1]].tobytes()
                    done.extend(packer.add((doc_id, own), len(own) // 4))
                yield rows(done)
        yield rows(list(packer.finish()))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, _PIECE)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of all documents with a checksum in place of their ids."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie when all documents are packed into training sequences."""
    return packed_pieces(spark.read.parquet(f"{folder}/documents.parquet"))
