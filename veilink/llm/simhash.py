"""Near-duplicate documents by SimHash: equal but for a few bits of a 64-bit fingerprint.

Exact copies share a fingerprint, so only distinct fingerprints are compared.
They are dealt into buckets such that any two within the radius meet in one:
the 64 bits are cut into two blocks more than the radius, and two
fingerprints within it agree on at least two blocks.  Inside a bucket the
distances are counted bit-sliced: bit planes stored vertically hold 64
fingerprints a machine word, their differences are summed by carry-save
counters, and words whose 64 distances all exceed the radius are given up.
Of the links found in a bucket only a spanning forest leaves the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from veilink.llm.arrays import other_columns
from veilink.operators.components import connected_components
from veilink.sources.storage import stored

BITS, SEED = 64, 42
SHINGLE_WORDS, RADIUS = 4, 4
#: Fingerprints that one task compares in a bucket, before the bucket is split into pairs of chunks.
CHUNK = 16_384
#: Buckets up to this size are compared side by side, larger ones each by itself, so many fingerprints at a time.
SMALL, AT_ONCE = 128, 256
_HASHES_AT_ONCE = 100_000
#: Rows of dealt buckets that a task compares together.
ROWS_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, A-Z lower-cased, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    ends = (ends - 1)[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    counts, total = np.zeros(BITS, np.int64), len(ends)
    for low in range(0, total, _HASHES_AT_ONCE):
        places = zip(starts[low : low + _HASHES_AT_ONCE], ends[low : low + _HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in places], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


# ------------------------------------------------------------------ comparison


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows of words: bit ``i % 64`` of word ``i // 64`` in row ``b`` is bit ``b`` of fingerprint ``i``."""
    bits = np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    room = np.zeros((BITS, -(-len(prints) // BITS) * BITS), np.uint8)
    room[:, : len(prints)] = bits.T
    return np.packbits(room, axis=1, bitorder="little").view("<u8")


def _within(differ: Callable[[int, np.ndarray], np.ndarray], valid: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, bit) of every comparison in ``valid`` with at most ``radius`` differences.

    ``differ(b, at)`` gives the words ``at`` of the differences in bit ``b``.
    """
    at = np.flatnonzero(valid)
    counters = np.zeros((radius.bit_length() + 1, len(at)), np.uint64)  # the last one stays set once a count overflows
    for b in range(BITS):
        carry = differ(b, at)
        for counter in counters[:-1]:
            carry, counter[:] = counter & carry, counter ^ carry
        counters[-1] |= carry
        if b % 8 == 7:
            beyond, equal = counters[-1].copy(), ~counters[-1]
            for k in range(len(counters) - 2, -1, -1):
                if radius >> k & 1:
                    equal &= counters[k]
                else:
                    beyond |= equal & counters[k]
                    equal &= ~counters[k]
            near = valid[at] & ~beyond
            alive = near != 0
            if not alive.any():
                return np.empty(0, np.int64), np.empty(0, np.int64)
            if not alive.all():
                at, near, counters = at[alive], near[alive], counters[:, alive]
    word, bit = np.nonzero(np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return at[word], bit


def _mask(valid: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(valid, (0, -len(valid) % BITS)), bitorder="little").view("<u8")


def _link(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the trees of ``a`` and ``b`` pairwise; afterwards every element points at the first of its tree."""
    while len(a):
        left, right = roots[a], roots[b]
        apart = left != right
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _small_buckets(bucket: np.ndarray, prints: np.ndarray, roots: np.ndarray, radius: int) -> None:
    """Compares each fingerprint with the next one of its bucket, then the one after that, all buckets at once."""
    planes = np.pad(bit_planes(prints), ((0, 0), (0, 3)))
    for lag in range(1, len(prints)):
        valid = bucket[lag:] == bucket[:-lag]
        if not valid.any():
            return
        skip, shift = divmod(lag, BITS)

        def differ(b: int, at: np.ndarray) -> np.ndarray:
            later = planes[b, at + skip] >> np.uint64(shift)
            if shift:
                later |= planes[b, at + skip + 1] << np.uint64(BITS - shift)
            return planes[b, at] ^ later

        word, bit = _within(differ, _mask(valid), radius)
        first = word * BITS + bit
        _link(roots, first, first + lag)


def _large_bucket(prints: np.ndarray, roots: np.ndarray, radius: int) -> None:
    """Compares ``AT_ONCE`` fingerprints at a time with all that follow them."""
    planes, size = bit_planes(prints), len(prints)
    width = planes.shape[1]
    for low in range(0, size, AT_ONCE):
        some = prints[low : low + AT_ONCE]
        whole = np.where(np.unpackbits(some.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"), ~np.uint64(0), np.uint64(0))
        first = low // BITS
        rest = width - first
        valid = np.tile(_mask(np.arange(first * BITS, size) >= low), len(some))
        word, bit = _within(lambda b, at: planes[b, first + at % rest] ^ whole[at // rest, b], valid, radius)
        _link(roots, low + word // rest, (first + word % rest) * BITS + bit)


def link_buckets(bucket: np.ndarray, prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For rows sorted by ``bucket``: the first row of each row's linked group inside its bucket."""
    roots = np.arange(len(prints))
    starts = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1))
    sizes = np.diff(starts, append=len(bucket))
    small = np.repeat((sizes > 1) & (sizes <= SMALL), sizes)
    rows = np.flatnonzero(small)
    if len(rows):
        own = np.arange(len(rows))
        _small_buckets(bucket[rows], prints[rows], own, radius)
        roots[rows] = rows[own]
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        own = np.arange(size)
        _large_bucket(prints[start : start + size], own, radius)
        roots[start : start + size] = start + own
    return roots


# ------------------------------------------------------------------ Spark


def _block_masks(radius: int) -> list[int]:
    """The bits on which a bucket's fingerprints agree: any two blocks out of ``radius + 2``."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(prints: DataFrame, radius: int = RADIUS, chunk: int = CHUNK) -> DataFrame:
    """Links (``u``, ``v``) that connect all ``node`` whose ``fingerprint`` differ in ``radius`` bits or fewer.

    ``prints`` has distinct fingerprints.  The links are a spanning forest per
    bucket, never all pairs.  A bucket beyond ``chunk`` fingerprints is split into
    chunks, and every two chunks meet in a task of their own.
    """
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(_signed(m))) for i, m in enumerate(_block_masks(radius))]
    dealt = prints.select("node", "fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    large = dealt.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("chunks")).where("chunks > 1")
    split = dealt.join(stored(large, "large_buckets"), "bucket", "left")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c != own)
    cells = F.transform(others, lambda c: F.xxhash64("bucket", F.least(c, own), F.greatest(c, own)))
    cell = F.explode(F.when(F.col("chunks").isNull(), F.array("bucket")).otherwise(cells))
    rows = split.select(cell.alias("bucket"), "fingerprint", "node").repartition("bucket").sortWithinPartitions("bucket")

    def links(found: pd.DataFrame) -> pd.DataFrame:
        node = found["node"].to_numpy()
        roots = link_buckets(found["bucket"].to_numpy(), found["fingerprint"].to_numpy(), radius)
        linked = roots != np.arange(len(roots))
        return pd.DataFrame({"u": node[linked], "v": node[roots[linked]]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS_AT_ONCE:
                found = pd.concat(held)
                # The last bucket may go on in the next batch.
                last = int(np.searchsorted(found["bucket"], found["bucket"].iat[-1]))
                yield links(found[:last])
                held = [found[last:]]
        if held:
            yield links(pd.concat(held))

    return rows.mapInPandas(compare, "u long, v long").distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """``docs`` without its text, plus ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in ``radius`` bits or
    fewer; ``component_id`` is the smallest ``doc_id`` (a whole number) that
    links lead to, the document's own included.  Null and text without words
    have fingerprint zero.  Every input row is returned; rows with a null id
    take the component of the documents with their fingerprint, or null.
    """
    rest = other_columns(docs, text, "fingerprint", "component_id")
    rows = stored(docs.select(*rest, fingerprint_column(F.col(text), shingle_words).alias("_print")), "fingerprints")
    groups = rows.groupBy(F.col("_print").alias("fingerprint")).agg(F.min(F.col(doc_id).cast("long")).alias("node"))
    groups = stored(groups.where(F.col("node").isNotNull()), "fingerprint_groups")
    named = groups.join(connected_components(near_links(groups, radius)), "node", "left")
    named = stored(named.select(F.col("fingerprint").alias("_print"), F.coalesce("component", "node").alias("component_id")), "duplicates")
    joined = rows.join(named, "_print", "left")
    return joined.select(*rest, F.lpad(F.lower(F.hex("_print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    Rows with the same id are one document and stay together; rows without an id stay.
    """
    found = near_duplicates(docs.select("doc_id", "text"))
    copies = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
