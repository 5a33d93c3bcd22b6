"""Benchmark items that stand in training documents.

A document leaks an item when a window of the item's length resembles it: of
all five-word shingles of the two, each counted as often as it occurs, four
fifths or more are common.  A text shorter than the item is one window of its
own length.  Windows get a SimHash of their shingles and are
looked up among the items' by multi-index hashing: the 64 bits are cut into
eight blocks, and two hashes within 18 bits agree on some block but for two
bits, so no item within that radius is missed.  What is found is then
compared exactly.

A window can only resemble an item if as many of its shingles occur in the
benchmark, so only such windows are hashed; that loses none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.llm.arrays import other_columns
from veilink.sources.storage import stored

SHINGLE_WORDS, SIMILARITY = 5, 0.8
RADIUS, BLOCKS = 18, 8
#: Items of one index; a larger benchmark is searched block by block, so that the driver and tasks hold a bounded one.
ITEMS_AT_ONCE = 10_000
#: Windows of a text hashed together.
SECTION = 50_000

_OTHER_MARKS = re.compile("[\x80-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2000-\u206f\u3000-\u303f]")
_TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_LEAK = pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("distance", pa.int32()), ("start_word", pa.int32()), ("n_words", pa.int32())])
LEAKS = "array<struct<item_id:bigint,similarity:double,distance:int,start_word:int,n_words:int>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters and digits."""
    text = (text or "").lower()
    if not text.isascii():
        text = _OTHER_MARKS.sub(" ", text)
    return text.encode("utf-8", "replace").translate(_TO_WORDS).split()


def word_number(word: bytes) -> int:
    """A 64-bit hash of the word, never 0."""
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little") or 1


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(numbers: np.ndarray, places: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Hashes of the shingles that start at ``places`` of a sequence of word numbers; five words or more."""
    size = SHINGLE_WORDS
    out = np.uint64(0)
    for k in range(size):
        out = _mixed(out * np.uint64(31) + numbers[k : len(numbers) - size + 1 + k][places] + np.uint64(1))
    return out


def simhash(shingles: np.ndarray) -> np.ndarray:
    """The 64-bit SimHash as eight bytes."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(2 * bits.sum(0, dtype=np.int64) > len(shingles), bitorder="little")


class Item(NamedTuple):
    item_id: int
    n_words: int
    shingles: Counter


class BenchmarkIndex:
    """The items of one block of a benchmark, found by SimHash."""

    def __init__(self, items: list[tuple[int, str | None]], similarity: float = SIMILARITY):
        split = [(i, w) for i, w in ((i, words_of(t)) for i, t in items) if len(w) >= SHINGLE_WORDS]
        self.similarity = similarity
        self.numbers = {w: word_number(w) for w in {w for _, words in split for w in words}}
        hashes = [shingle_hashes(self._numbered(words)) for _, words in split]
        self.items = [Item(i, len(words), Counter(h.tolist())) for (i, words), h in zip(split, hashes)]
        self.known = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]))
        sizes = np.array([i.n_words for i in self.items])
        self.of_length = {int(n): np.flatnonzero(sizes == n) for n in np.unique(sizes)}
        self.lengths = sorted(self.of_length)
        self.prints = np.array([simhash(h) for h in hashes], np.uint8).reshape(-1, BLOCKS)
        # near[k, v]: the items whose block k differs from v in at most RADIUS // BLOCKS bits.
        values = np.arange(256, dtype=np.uint8)
        self.near = np.stack([np.bitwise_count(values[:, None] ^ self.prints[None, :, k]) <= RADIUS // BLOCKS for k in range(BLOCKS)])

    def _numbered(self, words: list[bytes]) -> np.ndarray:
        """Numbers of the benchmark's words, 0 for all others."""
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))

    def _all_numbered(self, words: list[bytes]) -> np.ndarray:
        """Numbers of all words: were the others alike, their shingles would pull a SimHash one way."""
        others = {w: word_number(w) for w in set(words).difference(self.numbers)}
        return np.fromiter((self.numbers.get(w) or others[w] for w in words), np.uint64, len(words))

    def within_radius(self, found: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, item, distance) of every item of ``length`` words within the radius of a row of SimHashes."""
        items = self.of_length[length]
        near = self.near[:, :, items]
        rows, columns = np.nonzero(np.logical_or.reduce([near[k, found[:, k]] for k in range(BLOCKS)]))
        distances = np.bitwise_count(self.prints[items[columns]] ^ found[rows]).sum(axis=1, dtype=np.int64)
        close = distances <= RADIUS
        return rows[close], items[columns[close]], distances[close]

    def leaks(self, text: str | None) -> list[dict]:
        """The items that ``text`` leaks, each with its most similar window."""
        words = words_of(text)
        if not words or not self.items:
            return []
        numbers = self._numbered(words)
        best: dict[int, dict] = {}
        if len(words) >= SHINGLE_WORDS:
            known = numbers > 0
            places = np.flatnonzero(np.logical_and.reduce([known[k : len(words) - SHINGLE_WORDS + 1 + k] for k in range(SHINGLE_WORDS)]))
            found = shingle_hashes(numbers, places)
            at = np.searchsorted(self.known, found).clip(max=len(self.known) - 1)
            shared = np.zeros(len(words) - SHINGLE_WORDS + 2, np.int64)
            shared[places[self.known[at] == found] + 1] = 1
            if shared.any():
                hashes = shingle_hashes(self._all_numbered(words))
                self._search(hashes, np.cumsum(shared), best)
                self._search_longer(hashes, best)
        return [best[i] for i in sorted(best)]

    def _search(self, hashes: np.ndarray, shared: np.ndarray, best: dict[int, dict]) -> None:
        """Looks up the windows that share enough; ``shared`` counts the benchmark's shingles before each place."""
        longest = self.lengths[-1]
        for low in range(0, len(hashes), SECTION):
            part = hashes[low : low + SECTION + longest]
            before = shared[low : low + len(part) + 1]
            if before[-1] == before[0]:
                continue
            bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones = np.zeros((len(part) + 1, 64), np.int32)
            np.cumsum(bits, axis=0, out=ones[1:])
            for length in self.lengths:
                width = length - SHINGLE_WORDS + 1
                starts = np.flatnonzero(before[width:] - before[:-width] >= self.similarity * width)
                starts = starts[starts < SECTION]
                if not len(starts):
                    continue
                prints = np.packbits(2 * (ones[starts + width] - ones[starts]) > width, axis=1, bitorder="little")
                for row, i, distance in zip(*map(np.ndarray.tolist, self.within_radius(prints, length))):
                    start = int(starts[row])
                    self._compare(part[start : start + width], low + start, i, distance, best)

    def _search_longer(self, hashes: np.ndarray, best: dict[int, dict]) -> None:
        """Looks up a whole text among the items that are longer than it, as far as they can resemble it."""
        for length in self.lengths:
            width = length - SHINGLE_WORDS + 1
            if self.similarity * width <= len(hashes) < width:
                for _, i, distance in zip(*map(np.ndarray.tolist, self.within_radius(simhash(hashes)[None], length))):
                    self._compare(hashes, 0, i, distance, best)

    def _compare(self, window: np.ndarray, start: int, i: int, distance: int, best: dict[int, dict]) -> None:
        """Compares a window with item ``i`` exactly and keeps it if it is the most similar so far."""
        shingles = self.items[i].shingles
        common = (Counter(window.tolist()) & shingles).total()
        alike = common / (len(window) + shingles.total() - common)
        if alike >= self.similarity and (i not in best or alike > best[i]["similarity"]):
            best[i] = {
                "item_id": self.items[i].item_id,
                "similarity": alike,
                "distance": distance,
                "start_word": start,
                "n_words": len(window) + SHINGLE_WORDS - 1,
            }


def _leaked(text: Column, index: BenchmarkIndex) -> Column:
    """The items of ``index`` that a text leaks, as an array of structs."""

    @F.arrow_udf(LEAKS)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([index.leaks(t.as_py()) for t in texts], pa.list_(_LEAK))

    return find(text)


def _indexes(benchmark: DataFrame, count: int) -> Iterator[BenchmarkIndex]:
    """The benchmark in ``count`` blocks, each read when it is asked for."""
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for b in range(count):
        yield BenchmarkIndex([tuple(r) for r in rows.where(block == b).collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``docs`` without its text, one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    Adds ``item_id``, ``similarity``, ``distance`` (of the SimHashes),
    ``start_word`` and ``n_words`` (the most similar window; words are runs
    of letters and digits, counted from 0).  Null, empty and clean texts give
    no row; repeated rows each give theirs.  Items of fewer than five words say too
    little to be leaked and match nothing.  Of a benchmark of more than
    ``items_at_once`` items, each block's leaks are stored before the next is read.
    """
    new = ["item_id", "similarity", "distance", "start_word", "n_words"]
    rest = other_columns(docs, text, *new)
    count = max(1, -(-benchmark.count() // items_at_once))
    found = (docs.select(*rest, F.inline(_leaked(F.col(text), index))) for index in _indexes(benchmark, count))
    return next(found) if count == 1 else reduce(DataFrame.unionAll, (stored(part, "leaks") for part in found))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``docs`` without those that leak an item."""
    if benchmark.count() <= items_at_once:
        return docs.where(F.size(_leaked(F.col("text"), next(_indexes(benchmark, 1)))) == 0)
    # Equal texts leak the same items, so a digest of the text says which rows go.
    digest = F.sha2("text", 256)
    leaking = find_leaks(docs.select(digest.alias("_digest"), "text"), benchmark, items_at_once=items_at_once)
    return docs.join(leaking.select("_digest").distinct(), digest == F.col("_digest"), "left_anti")


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document, with where and how closely."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
