"""Token counts and byte-level BPE against the libraries, text by text."""

import os
import random

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from xmlyard.llm import byte_bpe, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)
TEXTS = st.text(st.sampled_from("aabeinorst  \n\t.,'!19é中😀▁\x00<>"), max_size=200) | st.text(max_size=60)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_counts_equal_the_library(texts):
    assert token_counts.counter(MODEL)(texts) == [len(LIBRARY.encode(t)) for t in texts]


def test_counts_of_long_words():
    rnd = random.Random(0)
    texts = ["a" * 999, "ab" * 499, " " * 700, "the" * 5000, "".join(rnd.choice("einorst") for _ in range(900)), "<s> </s>", None]
    assert token_counts.counter(MODEL)(texts) == [len(LIBRARY.encode(t or "")) for t in texts]


def test_counts_over_odd_rows(odd_docs, no_docs):
    rows = token_counts.count_tokens(odd_docs, MODEL, keep=["text", "n_words"]).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["n_tokens"] == len(LIBRARY.encode(r["text"] or "")) and r["n_words"] == "own" for r in rows)
    assert token_counts.count_tokens(no_docs, MODEL).count() == 0


@settings(max_examples=300, deadline=None)
@given(TEXTS.map(lambda t: t * 3), st.integers(1, 20))
def test_cuts_dont_change_tokens(text, every):
    enc = byte_bpe.encoding(RANKS)
    parts = byte_bpe.cut(text, every)
    assert "".join(parts) == text
    assert [i for p in parts for i in enc.encode_ordinary(p)] == enc.encode_ordinary(text)


def test_round_trip_over_odd_rows(odd_docs, no_docs):
    enc = byte_bpe.encoding(RANKS)
    rows = byte_bpe.encode(odd_docs, RANKS, keep=["text"]).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        text = r["text"] or ""
        assert bytes(r["decoded"]) == text.encode()
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == enc.encode_ordinary(text)
    assert byte_bpe.encode(no_docs, RANKS).count() == 0
