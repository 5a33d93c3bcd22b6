"""Spelling variants of words, grouped under the common form that they differ from by one letter.

Two words differ by one inserted, deleted or replaced letter exactly when
their common prefix and common suffix together reach the longer length minus
one.  The changed letter lies in some stretch of the longer word, and all
letters before and after that stretch are then the same.  Words therefore meet
by what stands around a stretch.  Inside such a group blocks of words, held as
matrices of code points, are compared whole.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.sources.storage import stored

LEAST_CHARS = 7
LEAST_COUNT = 2
# How many times as frequent as a variant its form must be.
FORM_RATIO = 10

# Letters per stretch, and most stretches of a word.  A group of words up to
# 3 * 16 letters long differs in three letters only, whatever the corpus.
STRETCH = 3
MOST_STRETCHES = 16

_WORDS = re.compile("[A-Za-z\u00C0-\u00FF]+")
# Distinct words counted before they are handed on, words per comparison batch, and cells of one comparison.
WORDS_AT_ONCE = 500_000
ROWS_AT_ONCE = 200_000
CELLS_AT_ONCE = 20_000_000


# ------------------------------------------------------------------ counting


def _lowered(text: str) -> str:
    """``text`` with A-Z, and nothing else, in lower case."""
    return text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def corpus_words(doc_id: int | None, text: str, least_chars: int, damage: int | None) -> Iterator[tuple[str, int]]:
    """(word, occurrences) of one text, words of ``least_chars`` letters or more.

    With ``damage`` a word loses one letter where the checksum of document and
    word is a multiple of it, which tells how well variants are found again.
    """
    for word, n in Counter(m.group() for m in _WORDS.finditer(_lowered(text))).items():
        if len(word) < least_chars:
            continue
        if damage:
            drawn = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if drawn % damage == 0:
                at = drawn % len(word)
                word = word[:at] + word[at + 1 :]
                if len(word) < least_chars:
                    continue
        yield word, n


def count_words(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least_chars: int = LEAST_CHARS, damage: int | None = None
) -> DataFrame:
    """(word, n): words of all texts, A-Z lower-cased, with their occurrences.  Null texts have none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for number, value in zip(batch["id"], batch["text"]):
                if value:
                    for word, n in corpus_words(None if pd.isna(number) else number, value, least_chars, damage):
                        found[word] += n
                if len(found) >= WORDS_AT_ONCE:
                    yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                    found.clear()
        if found:
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    # Ids travel as text, since pandas would turn whole numbers beside nulls into fractions.
    rows = docs.select(F.col(doc_id).cast("string").alias("id"), F.col(text).alias("text"))
    return rows.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


# ------------------------------------------------------------------ comparing


def _matrix(words: list[str], width: int, right: bool) -> np.ndarray:
    """Code points of ``words``, padded with zeros to ``width`` on the other side."""
    padded = "".join(w.rjust(width, "\0") if right else w.ljust(width, "\0") for w in words)
    return np.frombuffer(padded.encode("latin-1"), np.uint8).reshape(len(words), width)


def single_edits(left: np.ndarray, right: np.ndarray, lengths: np.ndarray, u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of rows ``u``, ``v`` differ by one edit, and where in the longer word it is at the earliest.

    ``left`` and ``right`` hold the words aligned to either side.  Their
    width is the longer length of the pairs, so padding never counts as equal.
    """
    width = left.shape[1]
    # Padding differs from every letter; two shorter words have the same padding and are left out.
    prefix = np.where((e := left[u] == left[v]).all(1), width, e.argmin(1))
    suffix = np.where((e := right[u, ::-1] == right[v, ::-1]).all(1), width, e.argmin(1))
    longer = np.maximum(lengths[u], lengths[v]) == width
    near = longer & (prefix < width) & (prefix + suffix >= width - 1)
    return near, np.maximum(width - 1 - suffix, 0)


def compare_groups(found: pd.DataFrame) -> pd.DataFrame:
    """For rows sorted by ``longer`` and ``meet``: each word's near words in its group, counted and the most frequent one.

    Block pairs are the rows against the same rows ``shift`` places on, so
    that many small groups are compared at once.  A pair that meets around
    several stretches counts at the first only.
    """
    out = []
    for width, rows in found.groupby("longer", sort=False):
        words, n, first, last = rows["word"].tolist(), rows["n"].to_numpy(), rows["first"].to_numpy(), rows["last"].to_numpy()
        meet = rows["meet"].to_numpy()
        starts = np.flatnonzero(np.r_[True, meet[1:] != meet[:-1]])
        ends = np.repeat(np.r_[starts[1:], len(meet)], np.diff(np.r_[starts, len(meet)]))
        left, right = _matrix(words, width, False), _matrix(words, width, True)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        pairs = []
        rest, shift, block = np.arange(len(words)), 1, max(1, CELLS_AT_ONCE // width)
        while len(rest := rest[rest + shift < ends[rest]]):
            for u in np.split(rest, range(block, len(rest), block)):
                v = u + shift
                near, at = single_edits(left, right, lengths, u, v)
                near &= (first[u] == first[v]) & (first[u] <= at) & (at < last[u])
                pairs.append(np.stack([u[near], v[near]]))
            shift += 1
        one, other = np.concatenate(pairs, 1) if pairs else np.empty((2, 0), np.int64)
        both = pd.DataFrame({"u": np.r_[one, other], "v": np.r_[other, one]})
        both["form_n"], both["form"] = n[both["v"]], [words[i] for i in both["v"]]
        both = both.sort_values(["u", "form_n", "form"], ascending=[True, False, True])
        best = both.groupby("u").agg(n_near=("v", "size"), form_n=("form_n", "first"), form=("form", "first"))
        out.append(best.assign(word=[words[i] for i in best.index]))
    return pd.concat(out)[["word", "n_near", "form_n", "form"]]


def _meeting_places(word: Column, longer: Column) -> Column:
    """What stands around each stretch of a word of ``longer`` letters, or of such a word with one letter less."""
    size = F.greatest(F.lit(STRETCH), F.ceil(longer / MOST_STRETCHES)).cast("int")

    def around(first: Column) -> Column:
        last = F.least(first + size, longer)
        after = longer - last
        key = F.xxhash64(longer, first, F.substring(word, F.lit(1), first), F.substring(word, F.length(word) - after + 1, after))
        return F.struct(longer.alias("longer"), first.alias("first"), last.alias("last"), key.alias("meet"))

    return F.transform(F.sequence(F.lit(0), longer - 1, size), around)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) of each word of ``words`` (word, n) that has near words.

    ``form`` is the most frequent near word, of equal ones the first in
    code-point order, and ``form_n`` its occurrences.
    """
    length = F.length("word")
    places = F.concat(_meeting_places(F.col("word"), length), _meeting_places(F.col("word"), length + 1))
    dealt = words.select("word", "n", F.inline(places)).repartition("meet").sortWithinPartitions("longer", "meet")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS_AT_ONCE:
                found = pd.concat(held, ignore_index=True)
                # The last group may go on in the next batch.
                key = found[["longer", "meet"]].to_numpy()
                last = int((key == key[-1]).all(1).argmax())
                if last:
                    yield compare_groups(found[:last])
                held = [found[last:]]
        if held:
            yield compare_groups(pd.concat(held, ignore_index=True))

    # Frames without rows have no text columns and stay behind.
    found = dealt.mapInPandas(lambda batches: filter(len, compare(batches)), "word string, n_near long, form_n long, form string")
    # Smallest word of the largest count: the count is negated, so that one minimum finds both.
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return near.select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form), whose chains never close: the last form of each chain.

    Each round doubles the steps that are behind a word.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        roots = joined.select("word", "root")
        if not joined.where("moved").head(1):
            return roots


def group_spellings(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``words`` (word, n; each word once) with ``form``, ``root``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent near word if it is at least ``ratio`` times
    as frequent as the word, else null; ``root`` is the end of the chain of
    forms, the word itself where there is none.  Letters are those of Latin-1.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants, else chains could close")
    words = stored(words.select("word", "n"), "words")
    near = words.join(stored(near_words(words), "near_words"), "word", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    judged = near.select(
        "word", "n", F.when(is_form, F.col("form")).alias("form"), F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")
    )
    judged = stored(judged, "word_forms")
    roots = follow_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def run_group_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants in all documents, with one word in 31 damaged, so that found variants can be told from missed ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return group_spellings(count_words(docs, damage=31).where(F.col("n") >= LEAST_COUNT))
