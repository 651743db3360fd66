"""Token counts of a sentencepiece BPE vocabulary by merging arrays.

Texts fall into pre-tokens (a run of spaces and what follows it), across
which no piece reaches. The pre-tokens a worker hasn't met lately are held
together as one ragged array of symbols. In each step every pre-token merges
its best pair, all at once; the symbols that survive are its tokens.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ..session import read_table
from .texts import with_text_columns

SPACE = "▁"
#: Pre-tokens whose count a worker remembers.
REMEMBERED = 500_000
#: A pre-token of more characters is left to the library, since merging it a
#: pair at a time takes quadratic time. Words don't come near this length.
LONGEST = 1_000
NO_RANK = np.int32(2**31 - 1)


class Vocabulary:
    """Symbols, their cost in tokens, and the pairs that merge."""

    def __init__(self, model_file: str):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        normal = [i for i in range(sp.get_piece_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        pieces = {sp.id_to_piece(i): sp.get_score(i) for i in normal}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the vocabulary has pieces that reach across words")
        chars = {c for p in pieces for c in p}
        # symbols 0 to 3 stand for unknown characters of 1 to 4 bytes
        symbols = {s: 4 + i for i, s in enumerate(sorted(chars | set(pieces)))}
        self.cost = np.array([1, 2, 3, 4, *(1 if s in pieces else len(s.encode()) for s in symbols)], np.int64)
        self.of_char = np.repeat(np.array([0, 1, 2, 3], np.int32), [0x80, 0x800 - 0x80, 0x10000 - 0x800, 0x110000 - 0x10000])
        for c in chars:
            self.of_char[ord(c)] = symbols[c]
        self.of_char[ord(" ")] = self.of_char[ord(SPACE)]
        order = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        self.n = len(symbols) + 4
        pairs = sorted(
            (symbols[p[:k]] * self.n + symbols[p[k:]], order[score], symbols[p])
            for p, score in pieces.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols
        )
        self.pairs = np.array([p for p, _, _ in pairs], np.int64)
        self.ranks = np.array([r for _, r, _ in pairs], np.int32)
        self.merged = np.array([m for _, _, m in pairs], np.int32)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols (``NO_RANK``: no piece) and where it stands."""
        pair = left.astype(np.int64) * self.n + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1).astype(np.int32)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_RANK), at

    def count(self, tokens: list[str]) -> np.ndarray:
        """Number of pieces and fallback bytes of each pre-token (none empty).

        ``rank`` and ``at`` describe the pair that a symbol forms with the
        next one; after a merge only the two pairs around it are looked up.
        """
        out = np.zeros(len(tokens), np.int64)
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        sym = self.of_char[np.frombuffer("".join(tokens).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(tokens), dtype=np.int32), lengths)
        rank, at = self.pair_ranks(sym, np.roll(sym, -1))
        rank[np.cumsum(lengths) - 1] = NO_RANK
        while len(sym):
            last = np.r_[owner[1:] != owner[:-1], True]
            starts = np.r_[0, np.flatnonzero(last)[:-1] + 1]
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(sym)]))
            stay = best != NO_RANK
            np.add.at(out, owner[~stay], self.cost[sym[~stay]])  # these have no pair left
            hits = np.flatnonzero((rank == best) & stay)
            hits = hits[np.r_[True, owner[hits[1:]] != owner[hits[:-1]]]] if len(hits) else hits
            sym[hits] = self.merged[at[hits]]
            ends = last[hits + 1]
            stay[hits + 1] = False
            # the merged symbol meets the one after its right half, and the one before it
            after = hits[~ends]
            rank[hits[ends]] = NO_RANK
            rank[after], at[after] = self.pair_ranks(sym[after], sym[after + 2])
            before = hits[(hits > 0) & ~last[hits - 1]] - 1
            rank[before], at[before] = self.pair_ranks(sym[before], sym[before + 1])
            sym, owner, rank, at = sym[stay], owner[stay], rank[stay], at[stay]
        return out


@lru_cache(maxsize=2)
def counter(model_file: str) -> TextCounter:
    return TextCounter(Vocabulary(model_file))


class TextCounter:
    """Counts the tokens of texts, merging each new pre-token once."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, int] = {}

    @staticmethod
    def split(text: str) -> list[str]:
        """Pre-tokens without their first space. The library puts a space
        before each text; an empty text has no token at all."""
        if not text:
            return []
        if SPACE in text:
            text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " ":
            return [t[1:] for t in re.findall(" +[^ ]*", " " + text)]
        return text.split(" ")

    def __call__(self, texts: list[str | None]) -> list[int]:
        split = [self.split(t or "") for t in texts]
        new = list({t for tokens in split for t in tokens} - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list({t for tokens in split for t in tokens})
        long = [t for t in new if len(t) > LONGEST]
        new = [t for t in new if len(t) <= LONGEST]
        self.known.update(zip(new, self.vocabulary.count([" " + t for t in new]).tolist()))
        self.known.update((t, len(self.vocabulary.library.encode(t))) for t in long)
        return [sum(map(self.known.__getitem__, tokens)) for tokens in split]


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``: how many tokens the sentencepiece library
    gives for the whole text, without begin and end tokens. 0 for an empty or
    NULL text; control strings like ``<s>`` in a text are ordinary text."""
    return with_text_columns(
        docs, lambda texts: [counter(model_file)(texts)], [StructField("n_tokens", LongType())], keep, text
    )


def context_fit(spark: SparkSession, folder: str, model_file: str | None = None, context: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is longer
    than a model's context."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(sized, model_file, keep=["doc_id", "n_bytes"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))
