"""Find near-duplicate documents by a Hamming join of MinHash signatures over several indexes.

A document is the set of its five-word shingles. Its signature keeps 16 bits of each of 64
minimum hashes; documents that share three quarters of their shingles differ in about 16 of the 64 values.
The join finds all pairs that differ in at most 31: the signature is cut into 16 chunks of four values, so
by the pigeonhole principle some chunk has one error at most. Each chunk is therefore indexed four times, with one value left out
each time, and such a pair meets in at least one index.

Links only serve to group documents, so no group ever lists all its pairs. Each index entry yields a spanning
forest of its documents under the signature threshold; the groups that these links form hold every pair that can
be similar. Within such a group the links are then confirmed on the full sets, again as a spanning forest.

An entry or group of more than ``PART`` documents is compared in parts, which some members from all over the group join. This
links nearly all that belongs together, at a cost that grows with the group and not with its square. Whatever is still apart
from the group's largest class then meets every other part, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabfit.llm.components import connected_components
from tabfit.llm.storage import stored
from tabfit.llm.texts import find_words, hash_windows, hash_words, key_groups, keyed_texts, mix, read_table, text_blocks

WORDS = 5
PART = 512
SHARED = 64  # about so many members of a large group join each of its parts
VALUES, CHUNK, MOST_ERRORS = 64, 4, 31
_FACTORS = np.random.default_rng(64).integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts of a block, text after text in ascending order, and where each text's begin and the last end.

    A text with fewer than five words has its whole word sequence as its only shingle; one without words has none.
    """
    n = len(ends) - 1
    starts, stops, text_of = find_words(raw, ends)
    words = hash_words(raw, starts, stops, lower=True)
    shingles = hash_windows(words, WORDS)
    inside = text_of[: len(shingles)] == text_of[WORDS - 1 :] if len(shingles) else np.zeros(0, bool)
    counts = np.bincount(text_of, minlength=n)
    first = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    whole = np.zeros(len(short), np.uint64)
    for i in range(WORDS - 1):
        has = counts[short] > i
        whole[has] = mix(whole[has] * np.uint64(31) + words[first[short[has]] + i])
    hashes = np.concatenate([shingles[inside], whole])
    owner = np.concatenate([text_of[: len(shingles)][inside], short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=n))])


def signatures(documents: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, a 128-bit digest of its shingle set and its MinHash signature (null for an empty set)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, raw, ends in text_blocks(batch.column(1)):
                hashes, cuts = shingle_sets(raw, ends)
                sizes = np.diff(cuts)
                some = np.flatnonzero(sizes)
                least = np.zeros((len(some), VALUES), "<u2")
                digest = np.zeros((2, len(sizes)), np.uint64)
                if len(some):
                    for i, factor in enumerate(_FACTORS):
                        least[:, i] = mix(np.minimum.reduceat(hashes * factor, cuts[some])) >> np.uint64(48)
                    digest[0, some] = np.add.reduceat(mix(hashes + np.uint64(1)), cuts[some])
                    digest[1, some] = np.add.reduceat(mix(hashes ^ np.uint64(0x5555555555555555)), cuts[some])
                signed = iter(x.tobytes() for x in least)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digest),
                                                  pa.array([next(signed) if s else None for s in sizes], pa.binary())], ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return keyed_texts(documents).mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def index_keys(signature: str = "signature"):
    """The keys under which a signature is indexed: every chunk with each of its values left out once."""
    value = lambda i: F.substring(signature, 2 * i + 1, 2)
    return F.array(*[F.xxhash64(F.lit(c * CHUNK + out), *[value(c * CHUNK + i) for i in range(CHUNK) if i != out]) for c in range(VALUES // CHUNK) for out in range(CHUNK)])


def spanning_links(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the items 0 to n - 1 exactly as all links between similar items would.

    ``similar(i, others)`` tells which of ``others`` item i is similar to. Each item is compared once with those that no link
    has reached yet.
    """
    links, left = [], np.arange(n)
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            item = reached.pop()
            hit = similar(item, left)
            if hit.any():
                found = left[hit].tolist()
                links += [(item, other) for other in found]
                reached += found
                left = left[~hit]
    return links


def _parts_of_groups(members: DataFrame) -> DataFrame:
    """``task`` and ``id``: every member in one part of its group, and about ``SHARED`` of a large group in all of its parts."""
    parts = F.ceil(F.col("n") / PART)
    everywhere = (parts > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.col("n")) < SHARED)
    part = F.when(everywhere, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), parts)))
    return members.select("group", "id", F.explode(part).alias("part")).select(F.xxhash64("group", "part").alias("task"), "id")


def _parts_still_apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """``task`` and ``id`` that bring together what large groups hold outside their largest class, with each other and with that class."""
    large = members.where(F.col("n") > PART).join(found.hint("merge"), "id", "left").select("group", "id", F.coalesce("component", "id").alias("class"))
    sizes = large.groupBy("group", "class").agg(F.count("*").alias("size"))
    split = sizes.groupBy("group").agg(F.max(F.struct("size", "class")).alias("main"), F.sum("size").alias("n")).where("main.size < n")
    upto = lambda size: F.sequence(F.lit(0).cast("long"), F.ceil(size / PART) - 1)
    rest, main = F.col("n") - F.col("main.size"), F.col("main.size")
    own = lambda size: F.pmod(F.xxhash64("id"), F.ceil(size / PART))
    pair = lambda kind, a, b: F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"))
    with_rest = F.transform(upto(rest), lambda i: pair("main", i, own(main)))
    with_all = F.concat(F.transform(upto(main), lambda i: pair("main", own(rest), i)), F.transform(upto(rest), lambda i: pair("rest", F.least(i, own(rest)), F.greatest(i, own(rest)))))
    met = large.join(split, "group").select("group", "id", F.explode(F.when(F.col("class") == F.col("main.class"), with_rest).otherwise(with_all)).alias("pair"))
    return met.select(F.xxhash64("group", "pair").alias("task"), "id")


def _link_groups(members: DataFrame, values: DataFrame, compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``id`` and ``component`` of everything that ``compare`` links to another member of its group.

    ``members`` has ``group``, ``id`` and ``n`` (the group's size), ``values`` the ``value`` to compare of each ``id``.
    """

    def links(tasks: DataFrame, values: DataFrame) -> DataFrame:
        return tasks.join(values, "id").select("task", "id", "value").repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long")

    members = stored(members, "members")
    found = stored(connected_components(links(_parts_of_groups(members), values.hint("merge"))), "groups")
    apart = stored(_parts_still_apart(members, found), "still_apart")
    if apart.isEmpty():
        return found
    # Mostly few rows: Spark then sends them to the values, and no text of another document is shuffled again.
    return stored(connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links(apart, values))), "groups")


def _forest_by_signature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links: list[tuple[int, int]] = []
    for group in key_groups(batches):
        ids = group.column(1).to_numpy()
        if len(ids) > 1:
            values = np.frombuffer(b"".join(group.column(2).to_pylist()), "<u2").reshape(-1, VALUES)
            near = lambda i, others: (values[others] != values[i]).sum(axis=1) <= MOST_ERRORS
            links += [(int(ids[i]), int(ids[j])) for i, j in spanning_links(len(ids), near)]
        if len(links) > 50_000:
            yield _links(links)
            links = []
    yield _links(links)


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs.max(axis=1, initial=-(2**63))), pa.array(pairs.min(axis=1, initial=2**63 - 1))], ["a", "b"])


def _forest_by_sets(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches):
            ids = group.column(1).to_numpy()
            if len(ids) < 2:
                continue
            parts = [shingle_sets(raw, ends) for _, _, raw, ends in text_blocks(group.column(2))]
            sizes = np.concatenate([np.diff(cuts) for _, cuts in parts])
            known, members = np.unique(np.concatenate([hashes for hashes, _ in parts]), return_inverse=True)
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            marked = np.zeros(len(known), np.int64)

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                own = members[cuts[i] : cuts[i + 1]]
                others_fit = (100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])).nonzero()[0]
                hit = np.zeros(len(others), bool)
                if len(others_fit):
                    some = others[others_fit]
                    first = np.cumsum(sizes[some]) - sizes[some]
                    at = np.arange(int(sizes[some].sum())) + np.repeat(cuts[some] - first, sizes[some])
                    marked[own] = 1
                    shared = np.add.reduceat(marked[members[at]], first)
                    marked[own] = 0
                    hit[others_fit] = 100 * shared >= percent * (sizes[some] + sizes[i] - shared)
                return hit

            yield _links([(int(ids[i]), int(ids[j])) for i, j in spanning_links(len(ids), similar)])

    return confirm


def link_documents(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents whose shingle sets share at least ``percent`` per cent of their union are linked; ``component_id`` is the smallest id
    that links reach, and ``kept`` marks the document that has it. Texts that are null or without words are
    linked with nothing. Ids must be unique; letters A-Z count as a-z.
    """
    signed = stored(signatures(documents), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "classes")
    keys = classes.select("id", F.explode(index_keys()).alias("group"))
    shared = keys.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    near = _link_groups(keys.join(shared.hint("merge"), "group"), classes.select("id", F.col("signature").alias("value")), _forest_by_signature)
    sizes = near.groupBy("component").agg(F.count("*").alias("n"))
    members = near.join(sizes.hint("merge"), "component").select(F.col("component").alias("group"), "id", "n")
    confirmed = _link_groups(members, keyed_texts(documents).toDF("id", "value"), _forest_by_sets(percent))
    linked = classes.select("set_a", "set_b", "n_shingles", "id").join(confirmed, "id", "left")
    component = F.coalesce("component", "id", "doc_id")
    return (signed.drop("signature").join(linked, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document, at a similarity of three quarters or more."""
    return link_documents(read_table(spark, tables_dir, "documents"))
