"""Token ids of texts, put together from the ids of their distinct chunks.

Where a tokenizer never joins what stands on both sides of a cut, the ids of a text are the ids of its
chunks in a row. Words repeat, so encoding each distinct chunk once saves most of the work.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkIds:
    """Remembers the ids (little-endian 32-bit) of up to ``limit`` chunks; when full it starts anew. Chunks over ``LONGEST`` characters are encoded each time."""

    LONGEST = 100

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self._encode, self._limit, self._known = encode, limit, {}

    def join(self, texts: Sequence[list[str]]) -> list[bytes]:
        """The ids of each text, given as its list of chunks."""
        new = list(set().union(*texts).difference(self._known)) if texts else []
        if len(self._known) + len(new) > self._limit:
            self._known = {}
            new = list(set().union(*texts))
        self._known.update(zip(new, self._encode(new)))
        find = self._known.__getitem__
        out = [b"".join(map(find, chunks)) for chunks in texts]
        for chunk in new:
            if len(chunk) > self.LONGEST:
                del self._known[chunk]
        return out


_CHUNK = re.compile(r" ?[^ ]+")
_IRREGULAR = re.compile(r" (?:\s|$)")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def byte_pair_chunks(folder: str | None) -> Callable[[list[str]], list[bytes]]:
    """Encode distinct chunks of text with the 50k byte-pair vocabulary, without special tokens.

    Latin text goes through the faster library for the same vocabulary. Other scripts keep to the ``tokenizers`` library, whose
    Unicode tables decide where words end.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(tokenizer_file("byte_bpe_50k.tiktoken", folder), "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    latin = tiktoken.Encoding("latin", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json", folder))
    full.encode_special_tokens = True

    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(piece) for piece in ranks]

    def encode(chunks: list[str]) -> list[bytes]:
        out = dict.fromkeys(chunks, b"")
        together = [c for c in chunks if c[:1] == " " and len(c) > 1 and (c.isascii() or max(c) < "ɐ") and not c[1].isspace()]
        if together:  # one call for all; no token crosses a chunk's end, so lengths in bytes part the ids again
            text = "".join(together)
            ids = latin.encode_to_numpy(text, disallowed_special=())
            ends = np.cumsum([len(c) for c in together] if text.isascii() else [len(c.encode()) for c in together])
            cuts = (4 * np.searchsorted(np.cumsum(sizes[ids]), ends, "left") + 4).tolist()
            flat = ids.astype("<u4").tobytes()
            out.update(zip(together, map(flat.__getitem__, map(slice, [0, *cuts], cuts))))
        for c in set(chunks).difference(together):
            out[c] = np.array(full.encode(c, add_special_tokens=False).ids, "<u4").tobytes()
        return [out[c] for c in chunks]

    return encode


@lru_cache(maxsize=1)
def byte_pair_encoder(folder: str | None) -> Callable[[list[str]], list[bytes]]:
    """Encode texts with the 50k byte-pair vocabulary, without special tokens.

    This tokenizer starts a new word at each space before a visible character, so texts are cut there; a
    text with another run of blanks is encoded whole.
    """
    known = ChunkIds(byte_pair_chunks(folder))
    return lambda texts: known.join([[t] if not t or _IRREGULAR.search(t) else _CHUNK.findall(t) for t in texts])
