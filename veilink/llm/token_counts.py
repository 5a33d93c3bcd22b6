"""Token counts of texts under a byte-level BPE vocabulary, without producing the tokens.

Only the number of tokens matters here, so each distinct piece of text is
merged once: all pieces of a batch lie in one ragged array of symbols, every
round applies each piece's lowest-ranked pair at once, and the symbols left
when no pair has a rank are its tokens.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.llm.arrays import other_columns
from veilink.llm.pieces import PieceCodes

_NONE = np.iinfo(np.int64).max


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class RankedMerges:
    """The merges of a byte-level BPE tokenizer file as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, pre = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError(f"{path}: not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        self.width = len(vocab)
        self.first = np.array([vocab[c] for c in byte_alphabet()])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        codes = np.array([vocab[a] * self.width + vocab[b] for a, b in merges])
        order = np.argsort(codes, kind="stable")
        self.codes, self.ranks = codes[order], order
        self.results = np.array([vocab[a + b] for a, b in merges])[order]
        self.specials = {t["content"]: 1 for t in spec.get("added_tokens", [])}

    def count(self, pieces: list[str]) -> list[int]:
        """Number of tokens of each (non-empty) piece."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        counts = np.zeros(len(raw), np.int64)
        owner = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
        symbols = self.first[np.frombuffer(b"".join(raw), np.uint8)]
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(symbols))
            pairs = symbols[:-1] * self.width + symbols[1:]
            at = np.searchsorted(self.codes, pairs).clip(max=len(self.codes) - 1)
            known = (self.codes[at] == pairs) & (owner[:-1] == owner[1:])
            ranks = np.append(np.where(known, self.ranks[at], _NONE), _NONE)
            lowest = np.minimum.reduceat(ranks, starts)
            counts[owner[starts]] = lengths
            lowest = np.repeat(lowest, lengths)
            hits = np.flatnonzero((ranks == lowest) & (ranks != _NONE))
            # Of pairs that overlap, as in "aaa", every other one from the left merges.
            index = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, index, 0))
            hits = hits[(index - run) % 2 == 0]
            symbols[hits] = self.results[at[hits]]
            keep = lowest != _NONE
            keep[hits + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts.tolist()


@lru_cache(maxsize=4)
def _counter(path: str) -> PieceCodes:
    merges = RankedMerges(path)
    return PieceCodes(merges.count, merges.specials)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text under the tokenizer file; null and empty texts have none."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        totals = np.zeros(len(texts), np.int64)
        for i, values in _counter(tokenizer).values(texts):
            totals[i] += sum(values)
        return pd.Series(totals)

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    One row per input row, repeated rows included; a null text counts as
    empty.  Columns of ``docs`` with the new names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    new = {"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": token_count(whole, tokenizer)}
    rest = other_columns(docs, text, *new, "over_limit")
    out = docs.select(*rest, *(c.alias(n) for n, c in new.items()))
    return out.withColumn("over_limit", F.col("n_tokens") > limit)


def run_count_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document, to plan packing and to find texts beyond a context window."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
