"""Operators on document texts, against brute-force versions on small made-up rows.

The rows hold null and empty texts, very long and periodic ones, ties, copies, and extra columns
whose names clash with those that the operators make.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.llm import line_rules, near_duplicates, suffix_dedup
from tabfit.llm.chunk_ids import byte_pair_encoder, tokenizer_file
from tabfit.llm.packing import Capacities, best_fit, pack_pieces, token_pieces
from tabfit.llm.sentence_pieces import MergeVocabulary, encode_and_decode

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, kept string, task long, size int, start double"


def _texts() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    passage = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = [passage(120) for _ in range(5)]
    texts = [None, "", "   \n", "one", "One", "two words", "a" * 3000, "ab" * 400, "日本語 🎉 \x00 x", "x  y\n\n x  y\n", base[0], base[0], base[0].upper()]
    for text in base:
        for cut in (0, 1, 2, 5, 12, 25, 40):
            edited = text.split(" ")
            for _ in range(cut):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" ".join(edited))
    texts += [passage(8) + " " + base[1][:200] + " " + passage(15) for _ in range(40)]
    texts.append("\n".join(rng.choice(base)[:60] for _ in range(3000)))
    return [(7 * i % 997, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "?", 1, 2, 0.5) for i, t in rows], SCHEMA).repartition(3)


def test_repeated_passages(spark, documents, rows, monkeypatch):
    seen, expected = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for start in range(len(raw) - 99):
            window = raw[start : start + 100]
            if window in seen:
                gone[start : start + 100] = True
            seen.add(window)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(int)))
        expected[doc_id] = (len(raw), edges.tolist(), np.frombuffer(raw, np.uint8)[~gone].tobytes())
    for many in (suffix_dedup.MANY_SEGMENTS, 5):  # few segments around an anchor, and too many for one suffix array
        monkeypatch.setattr(suffix_dedup, "MANY_SEGMENTS", many)
        got = {r.doc_id: (r.n_bytes, [x for run in r.removed for x in run], bytes(r.kept)) for r in suffix_dedup.remove_repeats(documents).collect()}
        assert got == expected


def test_longest_previous_match():
    text = b"abracadabra abracadabra"
    order = sorted(range(len(text)), key=lambda i: text[i:])
    shared = lambda a, b: next((k for k in range(len(text)) if text[a + k : a + k + 1] != text[b + k : b + k + 1] or not text[max(a, b) + k :]), len(text))
    common = np.array([0, *(shared(a, b) for a, b in zip(order, order[1:]))])
    found = suffix_dedup.longest_previous(np.array(order), common, 1)
    assert dict(zip(order, found.tolist())) == {i: max((shared(i, j) for j in range(i)), default=0) for i in range(len(text))}


def test_near_duplicates(documents, rows, monkeypatch):
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] < label[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    label[b], changed = label[a], True
    expected = {(i, len(s), label[i], label[i] == i) for i, s in sets.items()}
    assert {tuple(r) for r in near_duplicates.link_documents(documents).collect()} == expected
    monkeypatch.setattr(near_duplicates, "PART", 4)  # groups are compared in parts
    for everywhere in (0, 2):  # without shared members, later parts must find every link
        monkeypatch.setattr(near_duplicates, "SHARED", everywhere)
        assert {tuple(r) for r in near_duplicates.link_documents(documents).collect()} == expected


def test_line_quality_counts(documents, rows):
    got = {r.doc_id: r for r in line_rules.line_quality(documents).collect()}
    for doc_id, text in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r.base_failed and r.kept)
    kept = line_rules.keep_content(documents)
    assert kept.schema == documents.schema and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_menu_lines_are_boilerplate_at_any_length(spark):
    prose = ["The ferry leaves the old harbour at nine and returns before dark.", "Bring a coat, since the deck is cold in spring."]
    menu = lambda items, words: " | ".join(" ".join(f"item{i}{'abc'[k]}" for k in range(words)) for i in range(items)) + "."
    menus = [menu(items, words) for items, words in ((3, 1), (6, 1), (15, 1), (50, 1), (400, 1), (50, 2), (400, 2))]
    texts = menus + [f"{prose[0]}\n{x}\n{prose[1]}" for x in menus] + ["\n".join(prose), " ".join(f"word{i}" for i in range(400)) + ".", f"{prose[0]}\n* warm coat and gloves\n* bread for the birds\n{prose[1]}"]
    got = [r.n_lines - r.n_content_lines for r in line_rules.line_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got == [1] * 2 * len(menus) + [0, 0, 0]


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 7, 5])
    scores = rng.normal(size=lengths.sum())
    labels, at = line_rules.viterbi(scores, lengths, 0.7), 0
    value = lambda path, part: sum(s for s, x in zip(part, path) if x) + 0.7 * sum(a == b for a, b in zip(path, path[1:]))
    for n in lengths:
        part = scores[at : at + n]
        best = max(value([code >> i & 1 for i in range(n)], part) for code in range(2**n))
        assert value(labels[at : at + n].astype(int).tolist(), part) == pytest.approx(best)
        at += n


def test_sentence_pieces_match_the_library(documents, rows):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in encode_and_decode(documents).collect()}
    for doc_id, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids
        assert (got[doc_id].decoded, got[doc_id].n_mismatched) == (library.decode(ids), 0)


def test_merges_agree_without_the_library():
    vocabulary = MergeVocabulary(tokenizer_file("piece_bpe_32k.model"))
    rng = random.Random(2)
    words = ["▁" * rng.randint(1, 9) + "".join(rng.choice("theraoniné日😀0.") for _ in range(rng.randint(0, 60))) for _ in range(500)]
    expected = [np.array(vocabulary.library.encode(w[1:]), "<u4").tobytes() for w in words]
    assert [a for a, w in zip(vocabulary.encode_words(words), words) if len(w) > 1] == [b for b, w in zip(expected, words) if len(w) > 1]
    assert [a for a, w in zip(map(vocabulary.encode_long, words), words) if len(w) > 1] == [b for b, w in zip(expected, words) if len(w) > 1]


def test_packing_is_gapless_and_tight(documents, rows):
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    full.encode_special_tokens = True
    packed = pack_pieces(token_pieces(documents)).toPandas()
    for doc_id, text in rows:
        ids = np.array([*full.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = packed[packed.doc_id == doc_id].sort_values("piece")
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() == len(ids) and (pieces.length[1:] == 1024).all()
        assert pieces.ids_crc32.tolist() == [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(pieces.start, pieces.length)]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 1024


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 700, 800)
    sequence, _ = best_fit(lengths, Capacities(documents=4, attention=500_000, rule=rule, weights=(1, 0.5, 0.5)))
    assert np.bincount(sequence, lengths).max() <= 1024 and np.bincount(sequence).max() <= 4 and np.bincount(sequence, lengths**2).max() <= 500_000
    assert best_fit(lengths, Capacities())[0].max() + 1 <= 1.02 * lengths.sum() / 1024 + 1


def test_chunks_encode_like_whole_texts(rows):
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    full.encode_special_tokens = True
    texts = [t or "" for _, t in rows] + [" a <|endoftext|> b", "a \x85b", "don't  stop ", "\ta\x1c b"]
    assert [np.frombuffer(x, "<u4").tolist() for x in byte_pair_encoder(None)(texts)] == [full.encode(t, add_special_tokens=False).ids for t in texts]


def test_empty_table(documents):
    none = documents.where(F.lit(False))
    for result in (suffix_dedup.remove_repeats(none), near_duplicates.link_documents(none), line_rules.line_quality(none), pack_pieces(token_pieces(none)), encode_and_decode(none)):
        assert result.count() == 0
