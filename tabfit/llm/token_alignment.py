"""Align the tokens of two tokenizers over a corpus: which tokens of one stand for which of the other?

Both tokenizers cut the same bytes. Where both end a token, a group of tokens ends, and every token of the one is linked with
every token of the other in its group. The count of a pair of ids is the number of documents that hold it linked.

Most groups are one token on each side with the same bytes. A table made from the two vocabularies gives the partner of each id,
so these pairs are counted in vectors as long as a vocabulary. Only pairs from other groups go through a shuffle, once per
block of documents and not once per document.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tabfit.llm.chunk_ids import byte_pair_chunks, tokenizer_file
from tabfit.llm.storage import stored
from tabfit.llm.texts import keyed_texts, read_table

#: Text encoded together, and text whose documents look up their pairs' counts together.
PART_CHARACTERS, BLOCK_CHARACTERS = 1 << 20, 1 << 22
#: How many chunks of text are remembered with their ids, and how many characters they may have.
REMEMBERED, LONGEST_REMEMBERED = 600_000, 64
#: Neither tokenizer joins a visible character with a space after it.
_CHUNK = re.compile(r"(?!\Z)\s*+(?:\S++[^\S ]\s*+)*+\S*+")

CODED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "same array<int>, same_times array<int>, pairs array<long>, pair_times array<int>")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after another."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class TokenBytes:
    """What each id of a vocabulary stands for, as one run of bytes."""

    def __init__(self, pieces: list[bytes]):
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self._starts, self._all = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(pieces), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self._all[_ranges(self._starts[ids], self.sizes[ids])]


class Aligner:
    """Both vocabularies, and the groups that they form over texts."""

    def __init__(self, folder: str | None):
        from sentencepiece import SentencePieceProcessor

        with open(tokenizer_file("byte_bpe_50k.tiktoken", folder), "rb") as file:
            first = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, file)}
        library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model", folder))
        second = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else b"" if library.is_control(i) or library.is_unknown(i) else p.replace("▁", " ").encode()
                  for i in range(library.get_piece_size()) for p in [library.id_to_piece(i)]]
        self.a, self.b = TokenBytes([first.get(i, b"") for i in range(max(first) + 1)]), TokenBytes(second)
        partner = {piece: i for i, piece in sorted(enumerate(second), key=lambda x: not library.is_byte(x[0])) if piece}
        self.same = np.array([partner.get(first.get(i), -1) for i in range(max(first) + 1)])
        self._known: dict[str, bytes] = {}
        self._encode_a, self._library = byte_pair_chunks(folder), library

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all chunks by A, then by B, the number of each in every chunk, and the chunks' sizes in bytes. Short chunks are remembered, as words repeat."""
        new = [c for c in chunks if c not in self._known]
        if len(self._known) + len(new) > REMEMBERED:
            self._known, new = {}, chunks
        if new:
            second = self._library.encode([c[1:] for c in new], num_threads=1)  # the library adds the first space itself,
            second = [ids or [self._library.piece_to_id("▁")] for ids in second]  # but not to an empty text
            sizes = [len(c.encode()) for c in new]
            self._known.update((c, pack(f"<3I{len(b)}I", len(a) // 4, len(b), size, *b) + a) for c, a, b, size in zip(new, self._encode_a(new), second, sizes))
        found = list(map(self._known.__getitem__, chunks))
        for chunk in new:
            if len(chunk) > LONGEST_REMEMBERED:
                del self._known[chunk]
        numbers = np.frombuffer(b"".join(found), "<u4").astype(np.int64)
        starts = np.cumsum([0, *map(len, found)])[:-1] // 4
        n_a, n_b, sizes = (numbers[starts + i] for i in range(3))
        return numbers[_ranges(starts + 3 + n_b, n_a)], numbers[_ranges(starts + 3, n_b)], n_a, n_b, sizes


@lru_cache(maxsize=1)
def _digits() -> tuple[np.ndarray, np.ndarray]:
    """Every number below 2**16 in decimal, right-aligned with room for a mark, and which of its places count."""
    digits = (np.arange(1 << 16)[:, None] // 10 ** np.arange(4, -1, -1)) % 10
    shown = np.maximum.accumulate(digits > 0, axis=1)
    shown[:, -1] = True
    return np.pad(digits + 48, ((0, 0), (0, 1))).astype(np.uint8), np.pad(shown, ((0, 0), (0, 1)), constant_values=True)


def _decimal(numbers: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in decimal, each followed by its mark, as bytes; and where each mark stands."""
    digits, places = _digits()
    rows, shown = digits[numbers], places[numbers]
    rows[:, -1] = marks
    return rows[shown], np.cumsum(shown.sum(axis=1)) - 1


class ChunkGroups:
    """For each of some distinct chunks of text: the numbers of tokens, groups and links, the groups as text, and the linked pairs."""

    def __init__(self, aligner: Aligner, chunks: list[str]):
        n = len(chunks)
        a, b, n_a, n_b, sizes = aligner.encode(chunks)
        of_a, of_b = np.repeat(np.arange(n), n_a), np.repeat(np.arange(n), n_b)
        size_a, size_b = (np.bincount(of, vocabulary.sizes[ids], n).astype(np.int64) for of, ids, vocabulary in ((of_a, a, aligner.a), (of_b, b, aligner.b)))
        self.sound = (size_a == sizes) & (size_b == sizes)
        text = np.frombuffer("".join(c for c, ok in zip(chunks, self.sound) if ok).encode(), np.uint8)
        a, of_a, b, of_b = a[self.sound[of_a]], of_a[self.sound[of_a]], b[self.sound[of_b]], of_b[self.sound[of_b]]
        starts = np.cumsum(np.where(self.sound, sizes, 0)) - sizes
        wrong = np.flatnonzero((aligner.a.join(a) != text) | (aligner.b.join(b) != text))
        self.sound[np.flatnonzero(self.sound)[np.searchsorted(starts[self.sound], wrong, "right") - 1]] = False

        end_a, end_b = np.cumsum(aligner.a.sizes[a]), np.cumsum(aligner.b.sizes[b])
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        in_a, in_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
        chunk_of = of_a[np.cumsum(in_a) - 1]
        self.counts = np.stack([np.bincount(of_a, minlength=n), np.bincount(of_b, minlength=n), np.bincount(chunk_of, minlength=n),
                                np.bincount(chunk_of, in_a * in_b, n).astype(np.int64)])
        self._write(a, b, group_a, group_b, in_a, in_b, chunk_of, n)

        plain = (in_a == 1) & (in_b == 1)
        one_a, one_b = a[plain[group_a]], b[plain[group_b]]
        chunk, pair, times = [chunk_of[plain]], [one_a << 32 | one_b], [np.ones(len(one_a), np.int64)]
        if not plain.all():
            (key_a, n_a), (key_b, n_b) = (np.unique(group[~plain[group]] << 32 | ids[~plain[group]], return_counts=True) for group, ids in ((group_a, a), (group_b, b)))
            first, last = (np.searchsorted(key_b >> 32, key_a >> 32, side) for side in ("left", "right"))
            left, right = np.repeat(np.arange(len(key_a)), last - first), _ranges(first, last - first)
            chunk.append(chunk_of[key_a[left] >> 32])
            pair.append((key_a[left] & 0xFFFFFFFF) << 32 | key_b[right] & 0xFFFFFFFF)
            times.append(n_a[left] * n_b[right])
        chunk, pair, times = map(np.concatenate, (chunk, pair, times))
        order = np.argsort(chunk, kind="stable")
        self.pair, self.times = pair[order], times[order]
        self.size = np.bincount(chunk, minlength=n)
        self.start = np.cumsum(self.size) - self.size

    def _write(self, a, b, group_a, group_b, in_a, in_b, chunk_of, n) -> None:
        """``a1,a2|b1;a3|b2,b3`` for each chunk."""
        before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        ids, marks = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[np.arange(len(a)) + before_b[group_a]] = a
        ids[np.arange(len(b)) + (before_a + in_a)[group_b]] = b
        marks[before_a + before_b + in_a - 1] = ord("|")
        marks[before_a + before_b + in_a + in_b - 1] = ord(";")
        written, at = _decimal(ids, marks)
        tokens = np.bincount(chunk_of, in_a + in_b, n).astype(np.int64)
        stops = np.where(tokens > 0, np.append(at, -1)[np.cumsum(tokens) - 1] + 1, 0)
        stops = np.maximum.accumulate(stops).tolist()
        written = written.tobytes()
        self.text = [written[i:j] for i, j in zip([0, *stops], stops)]


@lru_cache(maxsize=1)
def _aligner(folder: str | None) -> Aligner:
    return Aligner(folder)


def _lists(of: np.ndarray, values: np.ndarray, n: int, type_: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type_))


def _align(aligner: Aligner, doc_ids: pa.Array, texts: list[str | None], block: int) -> pa.RecordBatch:
    """One row of the table ``CODED`` for each text."""
    n = len(texts)
    split = [_CHUNK.findall(" " + t) if t else [] for t in texts]
    chunks = list(set().union(*split))
    number = dict(zip(chunks, range(len(chunks))))
    groups = ChunkGroups(aligner, chunks)
    places = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
    sizes = np.fromiter(map(len, split), np.int64, n)
    of, stops = np.repeat(np.arange(n), sizes), np.cumsum(sizes)
    good = (sizes > 0) & (np.bincount(of, ~groups.sound[places], n) == 0)
    texts = list(map(groups.text.__getitem__, places.tolist()))
    digests = [hashlib.sha256(b"".join(texts[i:j])[:-1]).hexdigest() if ok else "" for i, j, ok in zip((stops - sizes).tolist(), stops.tolist(), good.tolist())]
    places, of = places[good[of]], of[good[of]]
    n_a, n_b, n_groups, n_links = (np.bincount(of, c[places], n).astype(np.int64) for c in groups.counts)

    held, often = np.unique(of * len(chunks) + places, return_counts=True)
    doc, chunk = np.divmod(held, max(len(chunks), 1))
    at = _ranges(groups.start[chunk], groups.size[chunk])
    doc, pair, times = np.repeat(doc, groups.size[chunk]), groups.pair[at], groups.times[at] * np.repeat(often, groups.size[chunk])
    distinct, code = np.unique(pair, return_inverse=True)  # small numbers, so that one sort finds the pairs of all texts
    keys, place = np.unique(doc * max(len(distinct), 1) + code, return_inverse=True)
    times = np.bincount(place, times, len(keys)).astype(np.int64)
    doc, code = np.divmod(keys, max(len(distinct), 1))
    pair = distinct[code]
    same = aligner.same[pair >> 32] == pair & 0xFFFFFFFF
    columns = [pa.array(np.full(n, block)), doc_ids, *map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array(digests, pa.string()),
               _lists(doc[same], pair[same] >> 32, n, pa.int32()), _lists(doc[same], times[same], n, pa.int32()),
               _lists(doc[~same], pair[~same], n, pa.int64()), _lists(doc[~same], times[~same], n, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in CODED.split(", ")])


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Runs of whole texts of about ``PART_CHARACTERS``, with their size."""
    sizes, first, total = [len(t.as_py() or "") for t in batch.column(1)], 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > PART_CHARACTERS:
            yield batch.slice(first, i - first), total
            first, total = i, 0
        total += size
    if batch.num_rows:
        yield batch.slice(first), total


def align_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of every document group and link, and how common its links are in the whole corpus.

    Tokenizer A is the 50k byte-pair vocabulary over a space and the text, B the 32k piece vocabulary over the text. Returns ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose count no other pair of their A id exceeds), ``count_sum``
    (counts of all links added up) and ``groups_sha256`` (digest of the groups' ids). A text that is null, empty, or not given back byte
    for byte by both tokenizers has zeros and an empty digest. Rows with the same id count as documents of their own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, filled = _aligner(tokenizer_dir), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part, size in _parts(batch):
                if filled and filled + size > BLOCK_CHARACTERS:
                    block, filled = block + 1, 0
                filled += size
                yield _align(aligner, part.column(0), part.column(1).to_pylist(), block)

    coded = stored(keyed_texts(documents).mapInArrow(encode, CODED), "aligned")
    same = _same_counts(coded)
    each = coded.select("block", F.explode("pairs").alias("pair")).groupBy("pair", "block").agg(F.count(F.lit(1)).alias("n"))
    pairs = stored(each.select("block", "pair", F.sum("n").over(Window.partitionBy("pair")).alias("n")), "pair_counts")
    best = same.copy()
    for a, n in pairs.groupBy(F.shiftright("pair", 32).cast("int")).agg(F.max("n")).collect():  # one row per id of A
        best[a] = max(best[a], n)

    def look_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["pair"].to_numpy())
        known, count = counts["pair"].to_numpy()[order], counts["n"].to_numpy()[order]
        n_best, total = np.zeros((2, documents.num_rows), np.int64)
        for ids, times in (("same", "same_times"), ("pairs", "pair_times")):
            lists, often = documents[ids].combine_chunks(), documents[times].combine_chunks().flatten().to_numpy().astype(np.int64)
            of, values = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
            n = same[values] if ids == "same" else count[np.searchsorted(known, values)]
            a = values if ids == "same" else values >> 32
            np.add.at(total, of, n * often)
            np.add.at(n_best, of, often * (n == best[a]))
        shown = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        return shown.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(total)).append_column("groups_sha256", documents["groups_sha256"])

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return coded.groupBy("block").cogroup(pairs.groupBy("block")).applyInArrow(look_up, schema)


def _same_counts(coded: DataFrame) -> np.ndarray:
    """For each id of A, the documents where it is linked with the id of B that has the same bytes."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())], ["id", "n"])

    totals = coded.select("same").mapInArrow(add_up, "id int, n long").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(1 << 16, np.int64)
    for i, n in totals:
        counts[i] = n
    return counts


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned tokens of every document."""
    return align_tokens(read_table(spark, tables_dir, "documents"))
