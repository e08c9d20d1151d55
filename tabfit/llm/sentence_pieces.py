"""Encode and decode texts with a merge-type SentencePiece vocabulary.

Encoding merges neighbouring symbols: an agenda holds every adjacent pair that forms a piece, and the pair
with the best score, the leftmost among equals, merges first. No piece reaches past the start of a word, so
the agendas of all new words of a batch advance together, one merge for each word and step, as array operations. Very long
words have an agenda in a heap. The ids of every distinct word are compared with the sentencepiece library; where
they ever differed, the library's would count, and ``n_mismatched`` would show it.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabfit.llm.chunk_ids import ChunkIds, tokenizer_file
from tabfit.llm.texts import keyed_texts, read_table

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NO_MERGE = np.int32(2**31 - 1)


class MergeVocabulary:
    """The pieces of a model, and for each pair of symbols the piece that it merges to."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused)
        ids = {self.library.id_to_piece(i): i for i in range(size) if not any(test(i) for test in special)}
        self._bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.size = size
        symbols = dict(ids)
        for piece in ids:
            for letter in piece:
                symbols.setdefault(letter, len(symbols) + size)  # a letter that only occurs inside pieces
        scores = sorted({self.library.get_score(i) for i in ids.values()}, reverse=True)
        rank = {score: k for k, score in enumerate(scores)}
        merges = {(symbols[piece[:k]] << 32) + symbols[piece[k:]]: (rank[self.library.get_score(i)], i)
                  for piece, i in ids.items() for k in range(1, len(piece)) if piece[:k] in symbols and piece[k:] in symbols}
        self._pairs = np.array(sorted(merges), np.int64)
        self._rank = np.array([merges[k][0] for k in self._pairs.tolist()], np.int32)
        self._merged = np.array([merges[k][1] for k in self._pairs.tolist()], np.int32)
        self._letters = np.full(0x110000, -1, np.int32)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self._letters[ord(symbol)] = i
        self.cuts_words = not any(SPACE in piece.lstrip(SPACE) for piece in ids)

    def _merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols; a pair that is no piece has the rank ``_NO_MERGE``."""
        keys = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        found = (self._pairs[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self._rank[at], _NO_MERGE), self._merged[at]

    def _finish(self, symbols: list[int], word: str) -> bytes:
        """Ids of the symbols; letters without a piece become their UTF-8 bytes."""
        out, at = [], 0
        for symbol in symbols:
            if 0 <= symbol < self.size:
                out.append(symbol)
                at += len(self.library.id_to_piece(symbol))
            else:
                out += [self._bytes[b] for b in word[at].encode()]
                at += 1
        return np.array(out, "<u4").tobytes()

    def encode_long(self, word: str) -> bytes:
        """Encode one word with an agenda of pairs in a heap."""
        symbols = [int(self._letters[ord(c)]) for c in word]
        before, after = list(range(-1, len(word) - 1)), [*range(1, len(word)), -1]
        agenda: list[tuple[int, int, int, int, int, int]] = []

        def offer(lefts: list[int]) -> None:
            lefts = [i for i in lefts if i >= 0 and after[i] >= 0]
            if lefts:
                rank, merged = self._merge(np.array([symbols[i] for i in lefts]), np.array([symbols[after[i]] for i in lefts]))
                for i, r, m in zip(lefts, rank.tolist(), merged.tolist()):
                    if r != _NO_MERGE:
                        heapq.heappush(agenda, (r, i, after[i], symbols[i], symbols[after[i]], m))

        offer(list(range(len(word) - 1)))
        while agenda:
            _, i, j, left, right, merged = heapq.heappop(agenda)
            if after[i] != j or symbols[i] != left or symbols[j] != right:
                continue  # one of the two has merged since
            symbols[i], symbols[j], after[i] = merged, -2, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            after[j] = -1
            offer([before[i], i])
        out, i = [], 0
        while i >= 0 and word:
            out.append(symbols[i])
            i = after[i]
        return self._finish(out, word)

    def _encode_group(self, words: list[str], width: int) -> list[bytes]:
        """Encode words of up to ``width`` letters together: each step merges the best pair of every word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = self._letters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        symbols = np.full((len(words), width + 1), -1, np.int32)
        symbols[np.arange(width + 1) < sizes[:, None]] = letters
        filled = np.arange(width + 1) < sizes[:, None]
        rank, merged = self._merge(symbols[:, :-1].ravel(), symbols[:, 1:].ravel())
        rank, merged = (x.reshape(len(words), width) for x in (np.where(filled[:, 1:].ravel(), rank, _NO_MERGE), merged))
        done, rows = np.full((len(words), width), -1, np.int32), np.arange(len(words))
        count = sizes.copy()
        column = np.arange(width)
        while len(rows):
            at = rank.argmin(axis=1)
            going = rank[np.arange(len(rows)), at] != _NO_MERGE
            done[rows[~going]] = symbols[~going, :-1]
            rows, at, symbols, rank, merged = rows[going], at[going], symbols[going], rank[going], merged[going]
            if not len(rows):
                break
            line = np.arange(len(rows))
            count[rows] -= 1
            symbols[line, at] = merged[line, at]
            shift = np.minimum(column + (column > at[:, None]), width)
            symbols[:, :-1] = np.take_along_axis(symbols, shift, axis=1)
            symbols[:, -1] = -1
            move = np.minimum(column + (column > at[:, None]), width - 1)
            rank, merged = np.take_along_axis(rank, move, axis=1), np.take_along_axis(merged, move, axis=1)
            rank[:, -1] = _NO_MERGE
            for near in (at - 1, at):
                ok = (near >= 0) & (near + 1 < count[rows])
                some, spot = line[ok], near[ok]
                rank[some, spot], merged[some, spot] = self._merge(symbols[some, spot], symbols[some, spot + 1])
                rank[line[~ok & (near >= 0)], near[~ok & (near >= 0)]] = _NO_MERGE
        kept = column < count[:, None]
        plain = ((done >= 0) & (done < self.size) | ~kept).all(axis=1)
        flat, stops = done[kept].astype("<u4").tobytes(), np.cumsum(count) * 4
        return [flat[b - 4 * n : b] if ok else self._finish(done[i, :n].tolist(), words[i])
                for i, (b, n, ok) in enumerate(zip(stops.tolist(), count.tolist(), plain.tolist()))]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word; a word starts with its escaped spaces."""
        found: dict[str, bytes] = {}
        shortest = 0
        for width in (6, 9, 12, 16, 24, 40):
            group = [w for w in words if shortest < len(w) <= width]
            for first in range(0, len(group), 50_000):
                found.update(zip(group[first : first + 50_000], self._encode_group(group[first : first + 50_000], width)))
            shortest = width
        return [found[w] if w in found else self.encode_long(w) for w in words]


@lru_cache(maxsize=1)
def _codec(path: str) -> tuple[MergeVocabulary, ChunkIds, set[str]]:
    vocabulary, wrong = MergeVocabulary(path), set()

    def checked(words: list[str]) -> list[bytes]:
        own = vocabulary.encode_words(words)
        theirs = vocabulary.library.encode([w[1:] for w in words], num_threads=1) if words else []
        for i, (word, ids) in enumerate(zip(words, theirs)):
            if len(word) > 1 and own[i] != np.array(ids, "<u4").tobytes():
                wrong.add(word)
                own[i] = np.array(ids, "<u4").tobytes()
        return own

    return vocabulary, ChunkIds(checked), wrong


def encode_and_decode(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode every whole text with begin and end ids, then decode the ids.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian 32-bit numbers), ``decoded`` and ``n_mismatched`` (words whose
    merges disagreed with the library). A null or empty text has the begin and end ids only.
    """
    path = model_path or tokenizer_file("piece_bpe_32k.model")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known, wrong = _codec(path)
        begin, end = (np.array([i], "<u4").tobytes() for i in (vocabulary.library.bos_id(), vocabulary.library.eos_id()))
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                escaped = [(" " + t).replace(" ", SPACE) if t else "" for t in part.column(1).to_pylist()]
                words = [_WORD.findall(t) if vocabulary.cuts_words else [t] * bool(t) for t in escaped]
                ids = [begin + x + end for x in known.join(words)]
                decoded = vocabulary.library.decode([np.frombuffer(x, "<u4").tolist() for x in ids], num_threads=1)
                missed = [sum(w in wrong for w in ws) if wrong else 0 for ws in words]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                                                  pa.array(decoded, pa.string()), pa.array(missed, pa.int64())], ["doc_id", "n_tokens", "ids", "decoded", "n_mismatched"])

    return keyed_texts(documents).mapInArrow(convert, "doc_id long, n_tokens long, ids binary, decoded string, n_mismatched long")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, tables_dir, "documents"))
    return coded.selectExpr("doc_id", "n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256", "n_mismatched")
