"""Passages that stand in an earlier document too, found by sorting suffixes across the corpus.

A passage is a string of ``length`` bytes.  Every passage has a mark: of the
shorter strings inside it, the one with the smallest hash.  Equal passages have
equal marks, and neighbouring passages mostly share theirs, so a text falls into
blocks of passages with one mark each.

1. The marks of all blocks are exchanged as hashes.  A passage whose mark stands
   in one document only cannot repeat, and most text ends here.
2. The other blocks are sorted as suffixes that start at their mark.  Each task
   sorts a run, in which a string tells only how much it shares with the one
   before and what follows.  A loser tree merges the runs; it knows how much two
   strings share and compares them from there on.  Equal passages end up next to
   each other, and all but those of the smallest document id are cut out.

In both exchanges a task sends an equal string once, however many of its
documents have it, so that a passage of very many documents is no burden for the
task that receives it.  A mark in very many different surroundings would still
be one: passages with such a mark are sorted one by one, as suffixes of their own.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.llm.arrays import other_columns
from veilink.sources.storage import stored

LENGTH = 50
# Bytes of a mark: three times eight, see _mark_hashes.
MARK = 24

# Bytes hashed at once, marks and suffixes held by a task before they are sent.
SECTION_BYTES = 2_000_000
MARKS_AT_ONCE = 2_000_000
SUFFIXES_AT_ONCE = 200_000
# A mark is frequent from so many texts on, and if it has more than this share of all marks.
# At most 1 / FREQUENT_SHARE marks are frequent, which bounds their list to 8 MB.
FREQUENT_TEXTS = 20_000
FREQUENT_SHARE = 1e-6

_FACTOR = 0x9E3779B97F4A7C15
_BYTE_HASHES = np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64)


# ------------------------------------------------------------------ blocks


def _mark_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``MARK`` bytes from each place on."""
    found, factor = _BYTE_HASHES[data], _FACTOR
    for size in (1, 2, 4):
        found = found[:-size] * np.uint64(factor) + found[size:]
        factor = factor * factor % (1 << 64)
    eight = found
    for size in (8, 16):
        found = found[: len(eight) - size] * np.uint64(factor) + eight[size:]
    found ^= found >> np.uint64(31)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(29))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class Blocks:
    """The blocks of some texts: ``text`` (its number), ``first`` passage, ``count`` of passages, ``mark`` and its place ``at``.

    Places are those in ``data``, the texts one after another.
    """

    def __init__(self, texts: list[bytes], length: int):
        self.data = b"".join(texts)
        self.starts = np.cumsum([0, *map(len, texts)])
        self.text = self.first = self.count = self.at = np.empty(0, np.int64)
        self.mark = np.empty(0, np.uint64)
        if len(self.data) < length:
            return
        hashes = _mark_hashes(np.frombuffer(self.data, np.uint8))
        marks = _lowest(hashes, length - MARK + 1)
        # Passages end inside their text: the last length - 1 places of a text start none.
        inside = np.zeros(len(self.data) + 1, np.int32)
        long = np.diff(self.starts) >= length
        np.add.at(inside, self.starts[:-1][long], 1)
        np.add.at(inside, self.starts[1:][long] - length + 1, -1)
        inside = np.cumsum(inside[: len(marks)]) > 0
        starts = np.zeros(len(marks) + 1, bool)
        starts[1:-1] = marks[1:] != marks[:-1]
        starts[self.starts[:-1][long]] = True
        edges = np.flatnonzero(starts[:-1] & inside)
        ends = np.flatnonzero(inside & np.r_[starts[1:-1] | ~inside[1:], True])
        self.first, self.count, self.mark = edges, ends - edges + 1, marks[edges]
        self.text = np.searchsorted(self.starts, edges, "right") - 1
        self.at = edges.copy()
        for some in np.array_split(np.arange(len(edges)), len(edges) // 100_000 + 1):
            self.at[some] += hashes[edges[some, None] + np.arange(length - MARK + 1)].argmin(1)


def sections(texts: Iterable[bytes], length: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Texts in groups of about ``SECTION_BYTES``: the pieces, each one's text number and its place in the text.

    A longer text is cut into overlapping pieces, so that no passage is lost or met twice.
    """
    held, size = [], 0
    for number, text in enumerate(texts):
        for place in range(0, max(1, len(text) - length + 1), SECTION_BYTES):
            piece = text[place : place + SECTION_BYTES + length - 1]
            held.append((piece, number, place))
            size += len(piece)
            if size >= SECTION_BYTES:
                yield _section(held)
                held, size = [], 0
    if held:
        yield _section(held)


def _section(held: list[tuple[bytes, int, int]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    pieces, numbers, places = zip(*held)
    return list(pieces), np.array(numbers, np.int64), np.array(places, np.int64)


def _packed(*values: object) -> bytes:
    return zlib.compress(pickle.dumps(values, 5), 1)


def _unpacked(packed: bytes) -> tuple:
    return pickle.loads(zlib.decompress(packed))


# ------------------------------------------------------------------ marks of several documents


def _short(marks: np.ndarray) -> np.ndarray:
    """The upper six bytes of each mark, which are what travels; a chance match only costs a comparison."""
    return marks >> np.uint64(16)


def send_marks(ids: np.ndarray, marks: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """(part, packed marks) of one task's texts: each mark once, with the number of its texts and one of their ids.

    Marks of several texts here are known to repeat: the other ids go to any part as they are.
    """
    # Stable, so that the places of a text stay together and count once.
    order = np.argsort(marks, kind="stable")
    ids, marks = ids[order], marks[order]
    new = np.r_[True, (marks[1:] != marks[:-1]) | (ids[1:] != ids[:-1])][: len(marks)]
    ids, marks = ids[new], marks[new]
    first = np.flatnonzero(np.r_[True, marks[1:] != marks[:-1]][: len(marks)])
    count = np.diff(np.r_[first, len(marks)])
    others = np.ones(len(marks), bool)
    others[first] = False
    known_ids, known = ids[others], _short(marks[others])
    ids, marks = ids[first], marks[first]
    # By part, and inside a part by id: ids then take next to no room.
    order = np.argsort(ids, kind="stable")
    part = (marks % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)
    order = order[np.argsort(part[order], kind="stable")]
    ids, marks, count = ids[order], _short(marks[order]), count[order]
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    for p, (start, end) in enumerate(zip(edges, edges[1:])):
        if end > start or len(known_ids) > p:
            sent = marks[start:end].view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
            yield p, _packed(sent, np.diff(ids[start:end], prepend=0), count[start:end], known_ids[p::parts], known[p::parts])


def repeated_marks(received: Iterable[bytes], parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of one part's packed marks, those of several documents: their ids and marks; and the frequent marks."""
    ids, marks, counts, known_ids, known = [], [], [], [], []
    for sent, steps, texts, other_ids, other in map(_unpacked, received):
        wide = np.zeros((len(steps), 8), np.uint8)
        wide[:, :6] = np.frombuffer(sent, np.uint8).reshape(-1, 6)
        marks.append(wide.view(np.uint64).ravel())
        ids.append(np.cumsum(steps))
        counts.append(texts)
        known_ids.append(other_ids)
        known.append(other)
    id_, mark, count = map(np.concatenate, (ids, marks, counts))
    order = np.argsort(mark, kind="stable")
    id_, mark, count = id_[order], mark[order], count[order]
    first = np.flatnonzero(np.r_[True, mark[1:] != mark[:-1]][: len(mark)])
    texts = np.add.reduceat(count, first) if len(first) else first
    repeated = np.repeat(texts > 1, np.diff(np.r_[first, len(mark)]))
    frequent = mark[first[texts > max(FREQUENT_TEXTS, FREQUENT_SHARE * parts * count.sum())]]
    return np.concatenate([id_[repeated], *known_ids]), np.concatenate([mark[repeated], *known]), frequent


# ------------------------------------------------------------------ sorted runs


def shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that are known to share ``known`` bytes."""
    end = min(len(a), len(b))
    step = 16
    while known < end:
        stop = min(end, known + step)
        differ = int.from_bytes(a[known:stop]) ^ int.from_bytes(b[known:stop])
        if differ:
            return stop - (differ.bit_length() + 7) // 8
        known, step = stop, step * 4
    return end


def front_coded(texts: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted strings as what each shares with the one before, and the rest of it."""
    kept = [0, *map(shared, texts, texts[1:])][: len(texts)]
    return kept, [t[k:] for t, k in zip(texts, kept)]


def decoded(kept: Iterable[int], rests: Iterable[bytes], items: Iterable) -> Iterator[tuple[int, bytes, object]]:
    """(shared with the one before, string, item) of a front-coded run."""
    text = b""
    for k, rest, item in zip(kept, rests, items):
        text = text[:k] + rest
        yield k, text, item


def merge_runs(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """One run out of several, by a loser tree that compares strings only behind what they are known to share.

    Of two strings that are not smaller than the last one put out, the one that
    shares more with it is the smaller.  Only where they share equally much are
    bytes compared, from there on, and the loser then keeps what it shares with
    the winner.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    runs = [*runs, *(iter(()) for _ in range(size - len(runs)))]
    end = (-1, b"", None)
    heads = [next(r, end) for r in runs]
    known = [h[0] for h in heads]
    losers = [-1] * size

    def play(winner: int) -> int:
        node = (winner + size) >> 1
        while node:
            other = losers[node]
            if other < 0:  # the first to come waits for its opponent
                losers[node] = winner
                return -1
            k = known[winner]
            if known[other] > k:
                losers[node], winner = winner, other
            elif known[other] == k >= 0:
                a, b = heads[other][1], heads[winner][1]
                both = shared(a, b, k)
                if a[both : both + 1] < b[both : both + 1]:
                    known[winner] = both
                    losers[node], winner = winner, other
                else:
                    known[other] = both
            node >>= 1
        return winner

    for leaf in range(size):
        best = play(leaf)
    while known[best] >= 0:
        yield known[best], heads[best][1], heads[best][2]
        heads[best] = next(runs[best], end)
        known[best] = heads[best][0]
        best = play(best)


# ------------------------------------------------------------------ equal passages

# Suffixes start with a byte that tells blocks from single passages.
_BLOCK, _SINGLE = b"\0", b"\1"


def _spans(flags: list[bool], length: int) -> list[tuple[int, int]]:
    """The bytes covered by each run of flagged passages, as (start, end)."""
    at, spans = 0, []
    for flag, run in groupby(flags):
        size = sum(1 for _ in run)
        if flag:
            spans.append((at, at + size + length - 1))
        at += size
    return spans


def repeats_of(blocks: dict[bytes, list[tuple]], length: int) -> Iterator[tuple]:
    """(id, copy, start, end) of what earlier documents have too, for the places (id, copy, start) of each block of one mark."""
    lowest = {block: min(place[0] for place in places) for block, places in blocks.items()}
    holder: dict[bytes, int] = {}
    if len(blocks) > 1:
        for block, low in lowest.items():
            for i in range(len(block) - length + 1):
                passage = block[i : i + length]
                if holder.get(passage, low) >= low:
                    holder[passage] = low
    for block, places in blocks.items():
        low = lowest[block]
        spans = _spans([holder[block[i : i + length]] < low for i in range(len(block) - length + 1)], length) if holder else []
        for id_, copy, start in places:
            for a, b in [(0, len(block))] if id_ > low else spans:
                yield id_, copy, start + a, start + b


class Run:
    """Suffixes collected by a task, sorted and sent as one run for each part."""

    def __init__(self, parts: int, length: int):
        self.parts, self.length = parts, length
        self.places: dict[tuple[bytes, bytes], list[tuple]] = {}
        self.size = 0

    def add(self, suffix: bytes, before: bytes, place: tuple) -> None:
        self.places.setdefault((suffix, before), []).append(place)
        self.size += 1

    def send(self) -> Iterator[tuple[int, bytes]]:
        runs: list[list] = [[] for _ in range(self.parts)]
        done: list[tuple] = []
        for (suffix, before), places in self.places.items():
            low = min(p[0] for p in places)
            size = len(before) + len(suffix) - 1
            done += [(i, copy, start, start + size) for i, copy, start in places if i > low]
            part = zlib.crc32(suffix[: 1 + (MARK if suffix[:1] == _BLOCK else self.length)]) % self.parts
            runs[part] += [(suffix, before, place) for place in places if place[0] == low]
        self.places, self.size = {}, 0
        for part, run in enumerate(runs):
            found = done[part :: self.parts]
            if run or found:
                run.sort(key=lambda x: x[0])
                kept, rests = front_coded([suffix for suffix, _, _ in run])
                yield part, _packed(kept, rests, [(before, *place) for _, before, place in run], found)


def merged_repeats(received: Iterable[bytes], length: int) -> Iterator[tuple]:
    """(id, copy, start, end) of repeated text, from all runs of one part."""
    runs = []
    for kept, rests, items, found in map(_unpacked, received):
        yield from found
        runs.append(decoded(kept, rests, items))
    blocks: dict[bytes, list[tuple]] = {}
    for known, suffix, (before, *place) in merge_runs(runs):
        if known < 1 + (MARK if suffix[:1] == _BLOCK else length):
            yield from repeats_of(blocks, length)
            blocks = {}
        blocks.setdefault(before + suffix[1:], []).append(tuple(place))
    yield from repeats_of(blocks, length)


def cut_text(text: bytes, edges: np.ndarray | None) -> tuple[int, list[int], bytes]:
    """Size of ``text``, the longest runs of its cut bytes, and the other bytes; ``edges`` are start, end, start, end of spans."""
    runs: list[int] = []
    kept, last = [], 0
    for start, end in sorted(zip(edges[::2], edges[1::2])) if edges is not None else ():
        if runs and start <= runs[-1]:
            runs[-1] = max(runs[-1], int(end))
        else:
            runs += [int(start), int(end)]
    for start, end in zip(runs[::2], runs[1::2]):
        kept.append(text[last:start])
        last = end
    return len(text), runs, b"".join([*kept, text[last:]])


# ------------------------------------------------------------------ Spark


def _part_labels(spark: SparkSession, parts: int) -> list[int]:
    """A number for each part, chosen so that Spark's hashing puts each into a partition of its own."""
    numbers = spark.range(40 * parts + 200).groupBy(F.pmod(F.hash("id"), F.lit(parts)).alias("at"))
    return [r["id"] for r in numbers.agg(F.min("id").alias("id")).collect()]


def _sent(rows: Iterable[tuple[int, bytes]], labels: list[int]) -> pd.DataFrame:
    return pd.DataFrame([(labels[part], packed) for part, packed in rows], columns=["part", "packed"])


def _by_part(rows: DataFrame, parts: int, use: Callable[[list[bytes]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``use`` on all packed rows (part, packed) of each part."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, last = [], None
        for batch in batches:
            for part, packed in zip(batch["part"], batch["packed"]):
                if part != last and held:
                    yield from use(held)
                    held = []
                held.append(packed)
                last = part
        if held:
            yield from use(held)

    return rows.repartition(parts, "part").sortWithinPartitions("part").mapInPandas(each, schema)


def _packed_texts(docs: DataFrame, doc_id: str, text: str, *more: Column) -> DataFrame:
    """(id, copy, packed, more): each text compressed.  ``copy`` tells rows with the same id apart."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: zlib.compress(t.encode("utf-8", "surrogatepass"), 1))

    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(whole).alias("copy"), pack(whole).alias("packed"), *more)


def repeated_spans(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, copy, start, end): bytes of texts covered by passages that also start in a document with a smaller id.

    Spans of a text may overlap or touch.  ``copy`` is the text's hash.
    """
    if length < MARK:
        raise ValueError(f"passages have at least {MARK} bytes")
    labels = _part_labels(docs.sparkSession, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parts = len(labels)

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, found, size = [], [], 0
        for batch in batches:
            id_ = batch["id"].to_numpy(np.int64)
            for pieces, numbers, _ in sections((t.encode("utf-8", "surrogatepass") for t in batch["text"]), length):
                blocks = Blocks(pieces, length)
                ids.append(id_[numbers[blocks.text]])
                found.append(blocks.mark)
                size += len(blocks.mark)
                if size >= MARKS_AT_ONCE:
                    yield _sent(send_marks(np.concatenate(ids), np.concatenate(found), parts), labels)
                    ids, found, size = [], [], 0
        if size:
            yield _sent(send_marks(np.concatenate(ids), np.concatenate(found), parts), labels)

    def several(received: list[bytes]) -> Iterator[pd.DataFrame]:
        ids, found, frequent = repeated_marks(received, parts)
        yield pd.DataFrame({"id": ids, "mark": found.astype(np.int64), "frequent": False})
        yield pd.DataFrame({"id": np.zeros(len(frequent), np.int64), "mark": frequent.astype(np.int64), "frequent": True})

    rows = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull())
    plain = rows.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sent = plain.mapInPandas(marks, "part long, packed binary")
    repeated = stored(_by_part(sent, parts, several, "id long, mark long, frequent boolean"), "repeated_marks")
    # A short list whatever the corpus, see FREQUENT_SHARE.
    often = np.array([r["mark"] for r in repeated.where("frequent").select("mark").collect()], np.uint64)
    wanted = repeated.where("not frequent").groupBy("id").agg(F.collect_list("mark").alias("marks"))

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = Run(parts, length)
        for batch in batches:
            marks = np.unique(np.concatenate([*batch["marks"]])).astype(np.uint64)
            for pieces, numbers, places in sections(map(zlib.decompress, batch["packed"]), length):
                blocks, data = (found := Blocks(pieces, length)), found.data
                short = _short(blocks.mark)
                chosen = marks[np.searchsorted(marks, short).clip(max=len(marks) - 1)] == short
                single = np.isin(short, often)
                ids, copies = batch["id"].to_numpy()[numbers], batch["copy"].to_numpy()[numbers]
                moved = places - blocks.starts[:-1]
                columns = (blocks.text, blocks.first, blocks.count, blocks.at, single)
                for number, first, count, at, alone in zip(*(c[chosen].tolist() for c in columns)):
                    id_, copy, start = int(ids[number]), int(copies[number]), first + int(moved[number])
                    if alone:
                        for i in range(count):
                            run.add(_SINGLE + data[first + i : first + i + length], b"", (id_, copy, start + i))
                    else:
                        run.add(_BLOCK + data[at : first + count + length - 1], data[first:at], (id_, copy, start))
                if run.size >= SUFFIXES_AT_ONCE:
                    yield _sent(run.send(), labels)
        if run.size:
            yield _sent(run.send(), labels)

    def spans(received: list[bytes]) -> Iterator[pd.DataFrame]:
        found = []
        for span in merged_repeats(received, length):
            found.append(span)
            if len(found) >= SUFFIXES_AT_ONCE:
                yield pd.DataFrame(found, columns=["id", "copy", "start", "end"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["id", "copy", "start", "end"])

    runs = _packed_texts(rows, doc_id, text).join(wanted, "id").mapInPandas(suffixes, "part long, packed binary")
    return _by_part(runs, parts, spans, "id long, copy long, start long, end long")


def cut_repeats(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``n_bytes``, ``spans`` and ``kept``.

    ``spans`` are the longest runs of bytes covered by passages of ``length``
    bytes that also start in a document with a smaller ``doc_id`` (a whole
    number), as array<struct<start, end>>; ``kept`` are the bytes outside them,
    which may begin or end inside a character.  Texts are judged as given, not
    by what is left of others.  Null texts are empty.  Rows with the same id
    don't count against each other; rows without an id are kept whole and
    count against none.  Columns named like a new one are replaced.
    """
    found = repeated_spans(docs, length, doc_id, text).groupBy("id", "copy")
    found = found.agg(F.flatten(F.collect_list(F.array("start", "end"))).alias("edges"))
    rest = other_columns(docs, text, "n_bytes", "spans", "kept")
    own = F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in rest)).alias("own")

    @F.pandas_udf("n_bytes long, edges array<long>, kept binary")
    def cut(packed: pd.Series, edges: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_text(zlib.decompress(p), e) for p, e in zip(packed, edges)], columns=["n_bytes", "edges", "kept"])

    texts = _packed_texts(docs, doc_id, text, own).join(found, ["id", "copy"], "left")
    done = texts.select("own", cut("packed", "edges").alias("cut"))
    pairs = F.transform(F.sequence(F.lit(0), F.size("cut.edges") - 1, F.lit(2)), lambda i: F.struct(F.get("cut.edges", i).alias("start"), F.get("cut.edges", i + 1).alias("end")))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    spans = F.when(F.size("cut.edges") > 0, pairs).otherwise(none)
    return done.select(*(F.col(f"own.`{c}`") for c in rest), "cut.n_bytes", spans.alias("spans"), "cut.kept")


def run_cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repeated text: its bytes, the runs they form, and a digest of what is kept."""
    cut = cut_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    removed, spans = F.col("n_bytes") - F.octet_length("kept"), F.size("spans").cast("long")
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), spans.alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
