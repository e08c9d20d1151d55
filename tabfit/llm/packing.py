"""Pack tokenized documents into training sequences by vector best-fit.

Every sequence has three capacities: tokens, documents and attention cost (the sum of squared lengths). Pieces are
placed longest first. Of the sequences with room in every capacity, a piece goes to the one that
is left with the smallest residual norm, or to the one whose residual capacities have the largest weighted dot
product with what the piece needs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tabfit.llm.chunk_ids import byte_pair_encoder
from tabfit.llm.texts import keyed_texts, read_table

END_OF_DOCUMENT = 2
BLOCK_PIECES = 20_000


@dataclass(frozen=True)
class Capacities:
    """What one sequence holds, and how to choose among sequences with room.

    ``documents`` and ``attention`` default to what never binds. ``rule`` is ``norm`` or ``dot``; ``weights`` rate the
    capacities, each taken as a share of its limit.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    rule: str = "norm"
    weights: tuple[float, float, float] = (1.0, 0.5, 0.5)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


def best_fit(lengths: np.ndarray, capacities: Capacities) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece. A piece that exceeds a capacity alone gets its own sequence."""
    limits, weights = capacities.limits(), np.array(capacities.weights)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, ids, n, made = np.zeros((3, 1024)), np.zeros(1024, np.int64), 0, 0
    order = np.argsort(-lengths, kind="stable")
    shortest = lengths.min(initial=capacities.tokens)
    for at in order:
        need = np.array([lengths[at], 1.0, float(lengths[at]) ** 2])
        room = left[:, :n]
        fits = np.flatnonzero((room[0] >= need[0]) & (room[1] >= 1) & (room[2] >= need[2]))
        if len(fits):
            if capacities.rule == "norm":
                after = (room[:, fits] - need[:, None]) / limits[:, None]
                best = fits[np.argmin(weights @ after**2)]
            else:
                best = fits[np.argmax((weights * need / limits**2) @ room[:, fits])]
        else:
            if n == left.shape[1]:
                left, ids = np.concatenate([left, np.zeros_like(left)], axis=1), np.concatenate([ids, np.zeros_like(ids)])
            best, ids[n], left[:, n] = n, made, limits
            n, made = n + 1, made + 1
        sequence[at], offset[at] = ids[best], capacities.tokens - left[0, best]
        left[:, best] -= need
        if left[0, best] < shortest or left[1, best] < 1:  # full: the last open sequence takes its place
            n -= 1
            left[:, best], ids[best] = left[:, n], ids[n]
    return sequence, offset


def token_pieces(documents: DataFrame, tokens: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize whole texts, add the end-of-document id and cut what is longer than ``tokens``.

    All pieces of a cut document have ``tokens`` ids, but for the first, which takes the rest. An empty or
    null text is its end-of-document id alone.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(tokenizer_dir)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part, out = batch.slice(first, 256), []
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    ids += end
                    size, start = len(ids) // 4, 0
                    for piece in range(-(-size // tokens)):
                        stop = size - (-(-size // tokens) - piece - 1) * tokens
                        out.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                        start = stop
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return keyed_texts(documents).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacities: Capacities = Capacities()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, start, length, ids_crc32).

    Pieces are spread by a hash and packed in blocks of ``BLOCK_PIECES``, each of which wastes less than a
    sequence, so memory stays the same for any number of documents. Within a task the order is fixed, so a repeated
    task packs alike.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id, waiting, rows = TaskContext.get().partitionId() << 40, [], 0

        def flush() -> pa.RecordBatch:
            nonlocal next_id, waiting, rows
            block = pa.Table.from_batches(waiting).combine_chunks()
            sequence, offset = best_fit(block["length"].to_numpy(), capacities)
            out = block.append_column("sequence_id", pa.array(sequence + next_id)).append_column("offset", pa.array(offset))
            next_id, waiting, rows = next_id + int(sequence.max()) + 1, [], 0
            return out.to_batches()[0]

        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_PIECES):
                part = batch.slice(first, BLOCK_PIECES)
                if rows + part.num_rows > BLOCK_PIECES:
                    yield flush()
                waiting.append(part)
                rows += part.num_rows
        if rows:
            yield flush()

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return pieces.repartition("doc_id", "piece").sortWithinPartitions("doc_id", "piece", "start", "length").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    return pack_pieces(token_pieces(read_table(spark, tables_dir, "documents")))
