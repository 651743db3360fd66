"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from ..session import read_table
from .texts import with_text_columns

#: How the vocabularies split a text before merging (published with them).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No match of the split pattern runs across the end of a run of letters or digits.
SAFE_CUT = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})")
#: Characters of a long text that are encoded at once.
CUT_EVERY = 200_000


@lru_cache(maxsize=4)
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file (one base64 token and its rank a line)."""
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def cut(text: str, every: int = CUT_EVERY) -> list[str]:
    """A long text in parts whose tokens, joined, are those of the whole."""
    parts, start = [], 0
    while len(text) - start > every:
        found = SAFE_CUT.search(text, start + every)
        if not found or found.start() >= len(text):
            break
        parts.append(text[start : found.start()])
        start = found.start()
    return [*parts, text[start:]]


def encode_text(enc: tiktoken.Encoding, text: str) -> np.ndarray:
    ids = [i for part in cut(text) for i in enc.encode_ordinary(part)]
    return np.array(ids, dtype="<u4")


def encode(docs: DataFrame, rank_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` and the text they decode to, ``decoded``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers,
    the form in which training shards are memory-mapped; ``decoded`` holds
    the raw bytes of these ids, which need not be cut between characters.
    A NULL text counts as empty: both columns are empty then. Special
    strings in a text are ordinary text.
    """

    def run(texts):
        enc = encoding(rank_file)
        ids = [encode_text(enc, t or "") for t in texts]
        return [i.tobytes() for i in ids], [enc.decode_bytes(i.tolist()) for i in ids]

    fields = [StructField("token_ids", BinaryType()), StructField("decoded", BinaryType())]
    return with_text_columns(docs, run, fields, keep, text)


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Per document: the number of tokens and digests of the ids and of the
    bytes they decode to, to compare two runs without moving the tokens."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode(read_table(spark, folder, "documents"), rank_file, keep=["doc_id"])
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
