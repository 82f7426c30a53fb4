"""Token ids of whole texts, with every distinct piece of text encoded once.

Byte-pair encoding never looks across the boundaries of its pre-tokenizer. Texts are cut at places that are such
boundaries in every vocabulary used here (before white space, and between an ASCII letter and ASCII punctuation), the
distinct pieces are encoded, and the ids are gathered back. The result equals encoding each text whole.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.words import LOWER, text_bytes

#: Texts with a special token or white space outside ASCII are encoded whole: cuts in them could move a boundary.
UNCUT = "<\\||[\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
#: Pieces remembered from batch to batch by one Python worker.
REMEMBERED = 400_000
#: How texts are split before merging, in the notation of the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPACE, LETTER, MARK, OTHER = range(4)
_KIND = np.array([SPACE if b == 32 or 9 <= b <= 13 else LETTER if chr(b).isalpha() and b < 128
                  else OTHER if b >= 127 or b < 32 or b == 39 or 48 <= b <= 57 else MARK for b in range(256)], np.uint8)
_CUT = np.zeros(16, bool)
_CUT[[4 * LETTER + SPACE, 4 * MARK + SPACE, 4 * OTHER + SPACE, 4 * LETTER + MARK, 4 * MARK + LETTER]] = True


class TokenizerFile:
    """A vocabulary of the `tokenizers` library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        vocabulary = self.tokenizer.get_vocab()
        self.lower = any(w.endswith("</w>") for w in vocabulary)
        self.last = np.zeros(self.size, bool)
        self.last[[i for w, i in vocabulary.items() if w.endswith("</w>")]] = True

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers.

        In a vocabulary that marks word ends, plain words are encoded together and parted after each end.
        """
        out: list[bytes] = [b""] * len(pieces)
        plain = [i for i, p in enumerate(pieces) if self.lower and p.strip().isalpha()]
        for at in range(0, len(plain), 2000):
            part = plain[at:at + 2000]
            ids = np.array(self.tokenizer.encode(b" ".join(pieces[i] for i in part).decode(), add_special_tokens=False).ids,
                           np.uint32)
            ends = np.flatnonzero(self.last[ids]) + 1
            data = ids.tobytes()
            for i, start, end in zip(part, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                out[i] = data[4 * start:4 * end]
        rest = sorted(set(range(len(pieces))) - set(plain))
        for at in range(0, len(rest), 1000):
            part = rest[at:at + 1000]
            for i, e in zip(part, self.tokenizer.encode_batch_fast([pieces[i].decode() for i in part], add_special_tokens=False)):
                out[i] = np.array(e.ids, np.uint32).tobytes()
        return out


class RankFile:
    """A vocabulary of the `tiktoken` library; `end` is the text of its one special token, numbered after the ranks."""

    lower = False

    def __init__(self, path: str, end: str = "<|endoftext|>"):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = len(ranks) + 1
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={end: len(ranks)})

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        return [np.array(self.encoding.encode(p.decode(), allowed_special="all"), np.uint32).tobytes() for p in pieces]


class Encoder:
    """Encodes Arrow text arrays with one vocabulary file."""

    def __init__(self, path: str):
        self.vocabulary = RankFile(path) if path.endswith(".tiktoken") else TokenizerFile(path)
        self.size = self.vocabulary.size
        self.known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the offsets between texts; nulls are empty."""
        data, ends = text_bytes(texts)
        if not data:
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        uncut = np.flatnonzero(pc.match_substring_regex(texts, UNCUT).fill_null(False).to_numpy(zero_copy_only=False))
        if self.vocabulary.lower:
            written, data = data, data.translate(LOWER)
            if len(uncut):
                # Special tokens are only those in lower case, so these texts keep the case in which they are written.
                data = bytearray(data)
                for i in uncut:
                    data[ends[i]:ends[i + 1]] = written[ends[i]:ends[i + 1]]
                data = bytes(data)
        kind = _KIND[np.frombuffer(data, np.uint8)]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = _CUT[4 * kind[:-1] + kind[1:]]
        for i in uncut:
            cut[ends[i]:ends[i + 1]] = False
        cut[ends] = True
        cut[0] = True
        at = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        codes, names = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        ids = list(map(self.known.get, names))
        missing = [i for i, x in enumerate(ids) if x is None]
        for i, x in zip(missing, self.vocabulary.encode([names[i] for i in missing]), strict=True):
            ids[i] = x
            if len(self.known) < REMEMBERED and len(names[i]) < 40:
                self.known[names[i]] = x
        table = np.frombuffer(b"".join(ids), np.uint32)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, per = np.cumsum(lengths) - lengths, lengths[codes]
        before = np.concatenate(([0], np.cumsum(per)))
        out = table[np.repeat(starts[codes] - before[:-1], per) + np.arange(before[-1])]
        return out, before[np.searchsorted(at, ends)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each file and Python worker."""
    return Encoder(path)


def vocabulary_size(path: str) -> int:
    """How many ids a vocabulary file has."""
    if path.endswith(".tiktoken"):
        with open(path, "rb") as lines:
            return sum(1 for _ in lines) + 1
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    return max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])]) + 1
