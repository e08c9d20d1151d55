"""Helpers shared by the text operators: Arrow text columns as byte arrays, words and their hashes.

A word is a maximal run of bytes other than space and the control characters
9 to 13. Both hold for UTF-8 text byte by byte, so words never split a character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BLOCK_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Only ``doc_id`` (long) and ``text`` (a null text becomes empty)."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES, rows: int = 1 << 30) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of at most ``rows`` whole texts of about ``limit`` bytes.

    Yields (first row, end row, the texts' bytes one after another, where each text starts and
    the last one ends), so that the arrays made from the bytes stay small whatever a batch holds.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        end = min(end, first + rows)
        yield first, end, raw[ends[first] : ends[end]], ends[first : end + 1] - ends[first]
        first = end


def find_words(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word of a block from ``text_blocks``."""
    inside = ~_SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[ends] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    stops = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    return starts, stops, np.searchsorted(ends, starts, "right") - 1


def hash_words(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` treats A-Z as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = stops - starts
    powers = np.full(int(lengths.max()), np.uint64(0x5851F42D4C957F2D))
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    letters = raw[within + np.repeat(starts, lengths)]
    values = _BYTE_VALUES[_LOWER[letters] if lower else letters] * powers[within]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64) * _GOLDEN)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` neighbouring hashes; entry i covers i to i + size - 1."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x2545F4914F6CDD1D) + hashes[i : i + n]
    return mix(out)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of every fit: a fifth of them, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def trigrams(raw: np.ndarray, ends: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every run of three bytes that lies within one text."""
    if len(raw) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    wide = raw.astype(np.uint32)
    keys = (wide[:-2] | (wide[1:-1] << np.uint32(8)) | (wide[2:] << np.uint32(16))) * np.uint32(0x9E3779B1)
    text_of = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    inside = text_of[:-2] == text_of[2:]
    return text_of[:-2][inside], (keys >> np.uint32(32 - bits)).astype(np.int64)[inside]


def key_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | pa.Table]:
    """The rows of each key in turn, from batches sorted by their first column (without nulls)."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if not len(keys):
            continue
        if waiting and waiting[-1].column(0)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting).combine_chunks() if len(waiting) > 1 else waiting[0]
            waiting = []
        for first, end in zip([0, *cuts.tolist()], cuts.tolist()):
            part = batch.slice(first, end - first)
            yield pa.Table.from_batches([*waiting, part]).combine_chunks() if waiting else part
            waiting = []
        waiting.append(batch.slice(int(cuts[-1]) if len(cuts) else 0))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks() if len(waiting) > 1 else waiting[0]


def key_blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never part the rows of one key, from batches sorted by their first column."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            part = batch.slice(first, rows)
            if sum(b.num_rows for b in waiting) >= rows:
                keys, last = part.column(0).to_numpy(), waiting[-1].column(0)[-1].as_py()
                same = int(np.argmax(keys != last)) if (keys != last).any() else len(keys)
                waiting.append(part.slice(0, same))
                if same == len(keys):
                    continue
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting, part = [], part.slice(same)
            waiting.append(part)
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def keep_rows(documents: DataFrame, decide: Callable[[pa.Array], Iterator[np.ndarray]]) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, whose ``text`` the function decides to keep; it yields masks for the texts of a batch, in order."""
    at = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *decide(batch.column(at))])))

    return documents.mapInArrow(keep, documents.schema)
