"""Ids of texts with special tokens equal those of the tokenizer on the whole text. All texts are made up for these tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfwise.llm.tokens import Encoder

TEXTS = ["<|ENDOFTEXT|> Tail", "a <|endoftext|> B", "Plain Words, then more", "No\u00a0Break Space", None, "", "<|EndOfText|><|endoftext|>", "Last ONE"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_special_tokens_count_only_as_they_are_written(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ids, ends = Encoder(path)(pa.array(TEXTS))
    whole = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [whole.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
