"""Keep documents by word and repetition rules and by the share of lines that read as content.

The rules reject texts that are very short or repeat themselves. The rest is judged line by line: a
linear-chain conditional random field with two labels, content and boilerplate, scores each line
by its features and each pair of neighbouring lines by their labels, and the Viterbi algorithm finds
the best labelling. A document stays if enough of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabfit.llm.texts import find_words, hash_windows, hash_words, keep_rows, keyed_texts, read_table, text_blocks

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, n_lines long, n_content_lines long, content_share double, kept boolean")

#: A line with more words than this speaks no more for content.
LONG_LINE = 20

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in ".,;:!?"]] = True


@dataclass(frozen=True)
class LineModel:
    """Weights of the line labeller; positive values speak for content.

    ``weights`` follow the features of ``line_features``: constant, symbols per word, share of capital
    letters, an earlier equal line, sentence punctuation, and length in words (log scale, up to ``LONG_LINE``
    words). Symbols beyond one in four words count seven times, so that single words between separators are
    boilerplate at any length of the line, also between ordinary lines.
    ``same`` is the score for two neighbouring lines with one label. ``min_share`` is the
    smallest share of words in content lines that a kept document has.
    """

    weights: tuple[float, ...] = (1.0, -6.0, -4.0, -2.0, 0.5, 0.4)
    same: float = 1.0
    min_share: float = 0.3


def viterbi(emissions: np.ndarray, lengths: np.ndarray, same: float) -> np.ndarray:
    """Best labelling (True: content) of many line sequences at once.

    ``emissions`` holds the content score of each line, sequence after sequence; boilerplate scores 0.
    Sequences advance together, longest first, so step t touches only those with more than t lines.
    """
    labels = np.zeros(len(emissions), bool)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    if not len(order):
        return labels
    first, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = np.searchsorted(-size, -np.arange(size[0]), "left")
    from_content = np.zeros((len(emissions), 2), bool)
    score = np.zeros((len(order), 2))
    score[:, 1] = emissions[first]
    for t in range(1, int(size[0])):
        n = int(active[t])
        stay, switch = score[:n] + same, score[:n, ::-1]
        best = np.maximum(stay, switch)
        rows = first[:n] + t
        from_content[rows, 0] = switch[:, 0] > stay[:, 0]
        from_content[rows, 1] = stay[:, 1] >= switch[:, 1]
        best[:, 1] += emissions[rows]
        score[:n] = best
    now = score[:, 1] >= score[:, 0]
    for t in range(int(size[0]) - 1, -1, -1):
        n = int(active[t])
        rows = first[:n] + t
        labels[rows] = now[:n]
        now[:n] = from_content[rows, now[:n].astype(int)]
    return labels


def repeated_words(hashes: np.ndarray, text_of: np.ndarray, n_texts: int, size: int = 5) -> np.ndarray:
    """Per text, the words inside ``size``-word windows that occur at least twice in it."""
    windows = hash_windows(hashes, size)
    inside = np.flatnonzero(text_of[: len(windows)] == text_of[size - 1 :]) if len(windows) else np.zeros(0, int)
    texts, keys = text_of[inside], windows[inside]
    order = np.lexsort((keys, texts))
    equal = (keys[order][1:] == keys[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    twice = np.zeros(len(order), bool)
    twice[1:] |= equal
    twice[:-1] |= equal
    cover = np.zeros(len(hashes) + 1, np.int64)
    at = inside[order[twice]]
    np.add.at(cover, at, 1)
    np.add.at(cover, at + size, -1)
    return np.bincount(text_of[np.cumsum(cover[:-1]) > 0], minlength=n_texts)


def _score_block(raw: np.ndarray, ends: np.ndarray, model: LineModel) -> list[np.ndarray]:
    n = len(ends) - 1
    starts, stops, text_of = find_words(raw, ends)
    hashes = hash_words(raw, starts, stops)
    n_words = np.bincount(text_of, minlength=n)

    def per_text(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return total[ends[1:]] - total[ends[:-1]]

    letters = np.zeros(len(raw) + 1, np.int8)
    letters[starts] += 1
    np.add.at(letters, stops, -1)
    characters = (np.cumsum(letters[:-1]) > 0) & ((raw & 0xC0) != 0x80)
    repeats = repeated_words(hashes, text_of, n)

    breaks = np.flatnonzero(raw == 10)
    line_starts = np.unique(np.concatenate([ends[:-1][np.diff(ends) > 0], breaks + 1]))
    line_starts = line_starts[line_starts < len(raw)]
    line_of = np.searchsorted(line_starts, starts, "right") - 1
    filled, first_word, words_in = np.unique(line_of, return_index=True, return_counts=True)
    line_text = text_of[first_word] if len(filled) else np.zeros(0, int)
    if len(filled):
        bounds = np.concatenate([line_starts, [len(raw)]])
        lo, hi = bounds[filled], bounds[filled + 1]
        hi = np.where(raw[hi - 1] == 10, hi - 1, hi)
        keys = hash_words(raw, lo, hi)  # the whole line, blanks included
        order = np.lexsort((np.arange(len(keys)), keys, line_text))
        again = np.zeros(len(keys), bool)
        again[order[1:]] = (keys[order][1:] == keys[order][:-1]) & (line_text[order][1:] == line_text[order][:-1])

        def per_line(mask: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(mask)])
            return total[hi] - total[lo]

        symbols = per_line(_SYMBOLS[raw]) / words_in
        features = np.stack([np.ones(len(filled)), np.minimum(symbols + 6 * np.maximum(symbols - 0.25, 0), 2.0), per_line(_UPPER[raw]) / np.maximum(hi - lo, 1),
                             again, per_line(_STOPS[raw]) > 0, np.log1p(np.minimum(words_in, LONG_LINE))], axis=1)
        content = viterbi(features @ np.array(model.weights), np.bincount(line_text, minlength=n), model.same)
    else:
        again = content = np.zeros(0, bool)
    n_lines = np.bincount(line_text, minlength=n)
    share = np.bincount(line_text, weights=words_in * content, minlength=n) / np.maximum(n_words, 1)
    failed = (n_words < 10) | (100 * repeats > 20 * n_words)
    return [n_words, per_text(characters), per_text(_SYMBOLS[raw]), np.bincount(line_text[again], minlength=n), repeats, failed,
            n_lines, np.bincount(line_text[content], minlength=n), share, ~failed & (share >= model.min_share)]


def line_quality(documents: DataFrame, model: LineModel = LineModel()) -> DataFrame:
    """Word counts, repetition counts and the keep decision of every document.

    Returns one row per input row: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    five-word windows found at least twice), ``base_failed`` (under 10 words, or over a fifth of the words
    repeat), the line labels' counts and ``kept``. A null or empty text has zero counts and is not
    kept. Only ``doc_id`` and ``text`` are read; other columns may have any name.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for batch in batches:
            for first, end, raw, ends in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], *map(pa.array, _score_block(raw, ends, model))], names)

    return keyed_texts(documents).mapInArrow(score, SCHEMA)


def keep_content(documents: DataFrame, model: LineModel = LineModel()) -> DataFrame:
    """The documents that ``line_quality`` keeps, with all their columns."""
    return keep_rows(documents, lambda texts: (_score_block(raw, ends, model)[-1] for _, _, raw, ends in text_blocks(texts)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and repetition counts and the keep decision of every document in ``documents``."""
    return line_quality(read_table(spark, tables_dir, "documents"))
