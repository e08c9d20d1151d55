"""Remove passages that repeat an earlier passage of the corpus, wherever they start.

Every string of ``LENGTH`` bytes that also starts earlier (in a document with a smaller id, or further left in the same one) is
removed, byte for byte; the first occurrence stays. Longest-previous-factor arrays find them: in the sorted order of all
suffixes, the longest earlier match of a suffix is one of two neighbours, the closest before it and the closest after it
that start earlier in the corpus.

One suffix array of a whole corpus fits no machine, so suffixes are first dealt into groups that equal strings share. The
smallest hash among the 40-byte strings inside a window of ``LENGTH`` bytes, its anchor, depends on the
window's bytes alone. Neighbouring windows mostly have the same anchor and form one segment.

1. All segments are sorted by anchor and content. Of equal segments, all but the first are repeats; a segment whose
   anchor occurs nowhere else is new. This settles nearly everything.
2. What is left (other text around the same anchor) goes, with its bytes, to the suffix arrays of its anchor's group.
3. An anchor with very many different segments is split further: its windows are compared one by one by their hashes, with
   minimum aggregates and joins that no frequent string can overload.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabfit.llm.storage import stored
from tabfit.llm.texts import key_blocks, keyed_texts, mix, read_table, text_blocks

LENGTH = 100
ANCHOR = 40
INSIDE = LENGTH - ANCHOR + 1
MANY_SEGMENTS = 4096
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _words_at(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; ``raw`` ends in at least eight bytes of padding."""
    return np.ndarray((len(raw) - 7,), np.uint64, raw.data, 0, (1,))


def hash_strings(words: np.ndarray, starts: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash the ``length`` bytes (eight at least) from each start."""
    out = np.full(len(starts), seed, np.uint64)
    for at in [*range(0, length - 8, 8), length - 8]:
        out = mix(out * _ODD + words[starts + at])
    return out


def find_segments(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of all texts of a block: text number, first start in the text, number of starts, anchor, content hash, loop.

    ``loop`` marks segments in which the anchor's string occurs twice, so that windows of one segment may be equal.
    """
    long_enough = np.diff(ends) >= LENGTH
    counts = np.where(long_enough, np.diff(ends) - LENGTH + 1, 0)
    if not counts.any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    padded = np.concatenate([raw, np.zeros(LENGTH, np.uint8)])
    words = _words_at(padded)
    n = len(raw)
    hashes = np.zeros(n, np.uint64)
    for at in range(0, ANCHOR, 8):
        hashes = (hashes ^ words[at : at + n]) * _ODD
        hashes ^= hashes >> np.uint64(29)
    least, span = hashes, 1
    while span * 2 <= INSIDE:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < INSIDE:
        least = np.minimum(least[: span - INSIDE], least[INSIDE - span :])
    text_of = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = at + ends[:-1][text_of]
    anchor = least[start]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text_of[1:] != text_of[:-1])
    first = np.flatnonzero(new)
    run = np.arange(len(start)) - np.repeat(first, np.diff(np.append(first, len(start))))
    first = np.flatnonzero(run % INSIDE == 0)  # a periodic text has one anchor for very long
    size = np.diff(np.append(first, len(start)))
    lo, hi, anchor = start[first], start[first] + size - 1, anchor[first]
    content = mix(hash_strings(words, lo, LENGTH) * np.uint64(3) + hash_strings(words, hi, LENGTH) + size.astype(np.uint64))
    inside = np.arange(INSIDE)
    loop = np.zeros(len(lo), bool)
    for i in range(0, len(lo), 8192):
        s = slice(i, i + 8192)
        left = (hashes[lo[s, None] + inside] == anchor[s, None]).argmax(axis=1) + lo[s]
        right = INSIDE - 1 - (hashes[hi[s, None] + inside[::-1]] == anchor[s, None]).argmax(axis=1) + hi[s]
        loop[s] = left != right
    return text_of[first], at[first], size, anchor, content, loop


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, raw, ends in text_blocks(batch.column(1), 1 << 19):
            text_of, start, size, anchor, content, loop = find_segments(raw, ends)
            ids = batch.column(0)[first:end].to_numpy()[text_of]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor.view(np.int64), content.view(np.int64), ids, start.astype(np.int32), np.where(loop, -size, size).astype(np.int32))],
                                             ["anchor", "content", "doc_id", "start", "size"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell repeats from segments still open, in rows sorted by anchor, content and position; new segments go.

    The first and the last anchor of a partition may continue in its neighbours, so their segments stay open.
    """
    last = None  # anchor and content of the row before
    held: list[pa.Table] = []  # first segments of the anchor in progress
    edge = True

    def open_segments(table: pa.Table, crosses: bool) -> pa.Table:
        several = crosses or table.num_rows > 1 or table["size"][0].as_py() < 0
        return table if several else table.slice(0, 0)

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        anchor, content = table["anchor"].to_numpy(), table["content"].to_numpy()
        before = np.concatenate([[last[0] if last else anchor[0]], anchor[:-1]]), np.concatenate([[last[1] if last else ~content[0]], content[:-1]])
        repeat = (anchor == before[0]) & (content == before[1])
        last = int(anchor[-1]), int(content[-1])
        yield from _answer(table.filter(pa.array(repeat)), True)
        firsts = table.filter(pa.array(~repeat))
        if not firsts.num_rows:
            continue
        keys = firsts["anchor"].to_numpy()
        cuts = np.flatnonzero(np.diff(keys)) + 1
        if held and held[0]["anchor"][0].as_py() == keys[0]:
            held.append(firsts.slice(0, int(cuts[0]) if len(cuts) else len(keys)))
            if not len(cuts):
                continue
            begin = int(cuts[0])
        else:
            begin = 0
        if held:
            yield from _answer(open_segments(pa.concat_tables(held), edge), False)
            edge = False
        end = int(cuts[-1]) if len(cuts) else 0
        if end > begin:
            middle, keys = firsts.slice(begin, end - begin), keys[begin:end]
            alone = np.ones(len(keys), bool)
            alone[1:] &= keys[1:] != keys[:-1]
            alone[:-1] &= keys[1:] != keys[:-1]
            alone &= middle["size"].to_numpy() > 0
            if edge:
                alone[keys == keys[0]] = False
                edge = False
            yield from _answer(middle.filter(pa.array(~alone)), False)
        held = [firsts.slice(end)]
    if held:
        yield from _answer(open_segments(pa.concat_tables(held), True), False)


def _answer(table: pa.Table, repeat: bool) -> Iterator[pa.RecordBatch]:
    if table.num_rows:
        size = np.abs(table["size"].to_numpy())
        yield pa.RecordBatch.from_arrays([table["anchor"].combine_chunks(), table["doc_id"].combine_chunks(), table["start"].combine_chunks(), pa.array(size.astype(np.int32)), pa.array(np.full(len(size), repeat))],
                                         ["anchor", "doc_id", "start", "size", "repeat"])


def longest_previous(position: np.ndarray, common: np.ndarray, enough: int) -> np.ndarray:
    """Length of the longest earlier match of each suffix, in suffix order.

    ``position`` tells where each suffix starts in the corpus, ``common[i]`` how many bytes it shares with the one before it in
    suffix order. The previous smaller position and the next smaller position give the two candidates. Their search
    follows the links already found, and ends early where fewer than ``enough`` bytes are shared (the result is then 0).
    """

    def one_side(position: np.ndarray, common: np.ndarray) -> np.ndarray:
        link, shared = np.arange(len(position)) - 1, common.copy()
        shared[:1] = 0
        active = np.flatnonzero(shared >= enough)
        while len(active):
            active = active[(position[link[active]] > position[active])]
            through = link[active]
            shared[active] = np.minimum(shared[active], shared[through])
            link[active] = link[through]
            active = active[shared[active] >= enough]
        return np.where(shared >= enough, shared, 0)

    after = one_side(position[::-1], np.concatenate([[0], common[1:][::-1]]))[::-1] if len(position) else common
    return np.maximum(one_side(position, common), after)


def _suffix_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts whose window occurs earlier, from rows (anchor, doc_id, start, segment) sorted by anchor."""
    for block in key_blocks(batches, 4096):
        segments = block["segment"].to_pylist()
        raw = np.frombuffer(b"".join(segments), np.uint8)
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        counts = sizes - LENGTH + 1
        owner = np.repeat(np.arange(len(segments)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = within + (np.cumsum(sizes) - sizes)[owner]
        doc_id, start = block["doc_id"].to_numpy()[owner], block["start"].to_numpy()[owner] + within
        windows = np.ndarray((len(raw) - LENGTH + 1,), f"S{LENGTH}", raw.data, 0, (1,))[begin]
        order = np.argsort(windows)
        rows = windows.view(np.uint8).reshape(-1, LENGTH)[order]
        differ = rows[1:] != rows[:-1]
        common = np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)])
        position = np.empty(len(order), np.int64)
        position[np.lexsort((start, doc_id))] = np.arange(len(order))
        found = order[longest_previous(position[order], common, LENGTH) >= LENGTH]
        yield pa.RecordBatch.from_arrays([pa.array(doc_id[found]), pa.array(start[found].astype(np.int32))], ["doc_id", "start"])


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the open segments of each text; of the anchors with many segments, the hashes of all windows."""
    schema = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("segment", pa.binary()), ("window", pa.int64())])
    for batch in batches:
        for doc_id, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            raw = text.encode()
            few = [(x["anchor"], x["start"], raw[x["start"] : x["start"] + x["size"] + LENGTH - 1]) for x in wanted if not x["many"]]
            if few:
                anchors, starts, segments = zip(*few)
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array([doc_id] * len(few)), pa.array(starts, pa.int32()), pa.array(segments), pa.nulls(len(few), pa.int64())], schema=schema)
            starts = [np.arange(x["start"], x["start"] + x["size"]) for x in wanted if x["many"]]
            if starts:
                starts = np.concatenate(starts)
                words = _words_at(np.frombuffer(raw + bytes(8), np.uint8))
                keys = [pa.array(hash_strings(words, starts, LENGTH, seed).view(np.int64)) for seed in (1, 2)]
                yield pa.RecordBatch.from_arrays([keys[0], pa.array(np.full(len(starts), doc_id)), pa.array(starts.astype(np.int32)), pa.nulls(len(starts), pa.binary()), keys[1]], schema=schema)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``size`` of runs of starts whose ``LENGTH`` bytes also start earlier."""
    texts = keyed_texts(documents)
    keys = ["anchor", "content", "doc_id", "start"]
    segments = texts.mapInArrow(_segments, "anchor long, content long, doc_id long, start int, size int")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    settled = stored(segments.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                     .mapInArrow(_settle, "anchor long, doc_id long, start int, size int, repeat boolean"), "segments")
    still_open = settled.where("not repeat")
    many = still_open.groupBy("anchor").agg((F.count("*") > MANY_SEGMENTS).alias("many"), F.count("*").alias("n"))
    wanted = still_open.join(many, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "size", "many")).alias("wanted"))
    cut = stored(texts.join(wanted.hint("merge"), "doc_id").select("doc_id", "text", "wanted")
                 .mapInArrow(_cut_segments, "anchor long, doc_id long, start int, segment binary, window long"), "open_segments")
    by_suffix = (cut.where("segment is not null").select("anchor", "doc_id", "start", "segment").repartition("anchor").sortWithinPartitions("anchor")
                 .mapInArrow(_suffix_arrays, "doc_id long, start int"))
    windows = cut.where("segment is null").select("anchor", "window", F.struct("doc_id", "start").alias("at"))
    first = windows.groupBy("anchor", "window").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    by_window = windows.join(first, ["anchor", "window"]).where("at > first").select("at.doc_id", "at.start")
    return settled.where("repeat").select("doc_id", "start", "size").union(by_suffix.union(by_window).withColumn("size", F.lit(1)))


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that overlapping or touching spans cover."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    first = np.flatnonzero(new)
    return starts[first], reach[np.append(first[1:], len(starts)) - 1] if len(first) else reach


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (start and stop of each removed run of bytes) and ``kept``, the remaining bytes.

    Texts count as UTF-8. A null text is empty, and a text of fewer than ``LENGTH`` bytes stays whole. Ids must be unique; they set the
    order in which occurrences count as earlier.
    """
    spans = repeated_spans(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part, sizes, removed, kept = batch.slice(first, 512), [], [], []
                for text, spans in zip(part.column(1).to_pylist(), part.column(2)):
                    raw, runs = text.encode(), []
                    if spans.is_valid:
                        start, size = (spans.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                        runs = list(zip(*(x.tolist() for x in merge_spans(start, start + size + LENGTH - 1))))
                    sizes.append(len(raw))
                    removed.append([{"start": a, "stop": b} for a, b in runs])
                    kept.append(b"".join(raw[a:b] for a, b in zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), len(raw)])))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
                                                 ["doc_id", "n_bytes", "removed", "kept"])

    return (keyed_texts(documents).join(spans.hint("merge"), "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(remove, "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier text, and a digest of what is left."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).selectExpr(
        "doc_id", "n_bytes", "aggregate(removed, 0L, (n, x) -> n + x.stop - x.start) AS n_removed", "bigint(cardinality(removed)) AS n_spans", "sha2(kept, 256) AS kept_sha256")
