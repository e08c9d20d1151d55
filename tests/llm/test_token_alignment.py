"""Aligned tokens against a plain version that follows both libraries' tokens one by one, on made-up texts."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabfit.llm.chunk_ids import tokenizer_file
from tabfit.llm.token_alignment import align_tokens

ODD = [None, "", " ", "  ", "▁", "a ▁b", "a\x00b", "<s> x </s>", "a<|endoftext|>b", "  two  ", "\n\nx\t", " \n a \n  b", "x \n\n y\r\nz", "tab\t\tx  y　z \x1c w\x85 v\xa0​u",
       "é́ ﬁ ½ ＡＢ 힣", "﻿a", "😀 日本 語  ", "aaaa" * 50 + " " * 70 + "b" + "=" * 77, "don't  I'LL 've", "日本語" * 3000]


def plain_groups(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Tokens of A and B between two offsets where both end, for each text with tokens."""
    library, full = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model")), Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    full.encode_special_tokens = True
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        pieces = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, file)}
    as_bytes = lambda i: bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode()
    out = {}
    for key, text in texts.items():
        a = [(i, pieces[i]) for i in full.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, as_bytes(i)) for i in library.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(p for _, p in a) != whole or b"".join(p for _, p in b) != whole:
            continue
        groups, left, right = [], 0, 0
        while a or b:
            if not groups or left == right:
                groups.append(([], []))
            if left <= right and a:
                left += len(a[0][1])
                groups[-1][0].append(a.pop(0)[0])
            else:
                right += len(b[0][1])
                groups[-1][1].append(b.pop(0)[0])
        out[key] = groups
    return out


def test_aligned_tokens(spark):
    rng = random.Random(8)
    words = ["the", "house", "Straße", "überall", "qué", "niño", "x1y2", "3.14", "don't", "anticonstitutionnellement", "日本", "--", "\n", "a\n\nb"] + ["".join(rng.choice("abcdefghiéß") for _ in range(9)) for _ in range(40)]
    texts = dict(enumerate(ODD + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 80))) for _ in range(150)]))
    texts |= {900: texts[30], 901: texts[30]}
    groups = plain_groups(texts)
    links = {key: Counter((a, b) for x, y in g for a in x for b in y) for key, g in groups.items()}
    counts = Counter(pair for found in links.values() for pair in found)
    best: dict[int, int] = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    expected = {key: (key, 0, 0, 0, 0, 0, 0, "") for key in texts}
    for key, g in groups.items():
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        n_best = sum(n for pair, n in links[key].items() if counts[pair] == best[pair[0]])
        expected[key] = (key, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(links[key].values()), n_best,
                         sum(n * counts[pair] for pair, n in links[key].items()), hashlib.sha256(shown.encode()).hexdigest())
    table = spark.createDataFrame([(key, text, 1, "x") for key, text in texts.items()], "doc_id long, text string, block int, pairs string").repartition(3)
    assert {r.doc_id: tuple(r) for r in align_tokens(table).collect()} == expected
    assert not align_tokens(table.limit(0)).count()
