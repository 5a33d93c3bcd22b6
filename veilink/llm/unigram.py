"""Encoding and decoding with a SentencePiece vocabulary as a unigram model.

A text becomes the sequence of pieces with the greatest sum of log scores.
Characters without a piece are written as their UTF-8 bytes, each a piece of
its own, so every text can be encoded and decoding returns it exactly.

Inside, the white-space marker is the space it stands for, and texts are
bytes.  Pieces hold spaces only at their start, so a text falls apart into
words that can be solved by themselves: each distinct word is solved once,
all new words of a batch side by side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.llm.arrays import other_columns
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
#: How far a byte piece scores below the lowest other piece.
BYTE_PENALTY = 10.0
#: Bytes of text held as words at once, cells of one table of best scores, and words remembered.
GROUP_BYTES, TABLE_CELLS, KNOWN_WORDS = 2_000_000, 4_000_000, 1_000_000

_WORD = re.compile(rb" *[^ \n]+|\n| +")
_GAP = re.compile(rb"(?<=[^ ])(?= )")


def double_array(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(base, check, value) of a trie: the child of node s on byte b is ``t = base[s] + b`` if ``check[t] == s``.

    ``value`` is a node's piece, or -1.  Node 0 is the root; no child has number 0.
    """
    tree: dict = {}
    for piece, number in pieces.items():
        node = tree
        for b in piece:
            node = node.setdefault(b, {})
        node[-1] = number
    base, check, value = [0], [0], [-1]
    free = 1
    queue = [(0, tree)]
    for at, node in queue:
        value[at] = node.get(-1, -1)
        children = sorted(b for b in node if b >= 0)
        if not children:
            continue
        while free < len(check) and check[free] >= 0:
            free += 1
        first = max(free, children[0])
        while any(first - children[0] + b < len(check) and check[first - children[0] + b] >= 0 for b in children):
            first += 1
        free = max(free, first - 256)  # gaps further back stay empty, so that no search is long
        start = first - children[0]
        base[at] = start
        grow = start + 256 - len(check)
        for column, fill in ((base, 0), (check, -1), (value, -1)):
            column.extend([fill] * max(0, grow))
        for b in children:
            check[start + b] = at
            queue.append((start + b, node[b]))
    return np.array(base), np.array(check), np.array(value)


class UnigramModel:
    """Pieces and log scores of a SentencePiece file with byte fallback.

    A file made by pair merging scores its pieces by their rank alone; their
    log scores are then those of Zipf's law, ``-ln(rank + 1)`` less the
    logarithm of its sum.
    """

    def __init__(self, path: str):
        sp = SentencePieceProcessor(model_file=path)
        numbers = range(sp.get_piece_size())
        self.bytes_of = [b"" if sp.is_control(i) or sp.is_unknown(i) else sp.id_to_piece(i).replace(MARKER, " ").encode() for i in numbers]
        own = {int(sp.id_to_piece(i)[3:5], 16): i for i in numbers if sp.is_byte(i)}
        if len(own) < 256:
            raise ValueError(f"{path}: the vocabulary has no byte pieces")
        for b, i in own.items():
            self.bytes_of[i] = bytes([b])
        self.byte_pieces = np.array([own[b] for b in range(256)])
        words = {p: i for i, p in enumerate(self.bytes_of) if p and not sp.is_byte(i)}
        if any(b" " in p.lstrip(b" ") or b"\n" in p[1:] or p[:1] == b"\n" and len(p) > 1 for p in words):
            raise ValueError(f"{path}: pieces that span words are not supported")
        self.base, self.check, self.value = double_array(words)
        scores = np.array([sp.get_score(i) for i in numbers])
        known = scores[list(words.values())]
        if (known == np.round(known)).all():
            scores = -np.log1p(np.maximum(-scores, 0)) - np.log(np.sum(1 / (1 - known)))
        self.scores = scores
        self.scores[self.byte_pieces] = scores[list(words.values())].min() - BYTE_PENALTY
        self._known: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    # ------------------------------------------------------------ encoding

    def best(self, words: list[bytes]) -> list[bytes]:
        """The best pieces of each word, as 32-bit ids."""
        out: list[bytes] = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        low = 0
        while low < len(order):
            high, longest = low, 0
            while high < len(order):
                longest = len(words[order[high]])
                if high > low and (high - low + 1) * (longest + 1) > TABLE_CELLS:
                    break
                high += 1
            chosen = order[low:high]
            for i, ids in zip(chosen, self._solve([words[i] for i in chosen])):
                out[i] = ids
            low = high
        return out

    def _solve(self, words: list[bytes]) -> Iterator[bytes]:
        """Viterbi over all ``words`` at once, one byte position after the other."""
        lengths = np.array([len(w) for w in words])
        width = int(lengths[-1])
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
        score = np.full((len(words), width + 1), -np.inf)
        score[:, 0] = 0
        piece = np.zeros((len(words), width + 1), np.int32)
        source = np.zeros((len(words), width + 1), np.int32)

        def reach(rows: np.ndarray, start: int, end: int, pieces: np.ndarray) -> None:
            total = score[rows, start] + self.scores[pieces]
            better = total > score[rows, end]
            rows = rows[better]
            score[rows, end], piece[rows, end], source[rows, end] = total[better], pieces[better], start

        for start in range(width):
            rows = np.flatnonzero(lengths > start)
            reach(rows, start, start + 1, self.byte_pieces[text[rows, start]])
            node, at = np.zeros(len(rows), np.int64), start
            while len(rows) and at < width:
                child = self.base[node] + text[rows, at]
                child[child >= len(self.check)] = 0
                at += 1
                found = (self.check[child] == node) & (child > 0) & (lengths[rows] >= at)
                rows, node = rows[found], child[found]
                whole = self.value[node] >= 0
                reach(rows[whole], start, at, self.value[node[whole]])

        steps, end, rows = [], lengths.copy(), np.arange(len(words))
        while len(rows):
            steps.append((rows, piece[rows, end[rows]]))
            end[rows] = source[rows, end[rows]]
            rows = rows[end[rows] > 0]
        owner = np.concatenate([r for r, _ in reversed(steps)])
        ids = np.concatenate([p for _, p in reversed(steps)])[np.argsort(owner, kind="stable")].astype("<i4").tobytes()
        ends = np.cumsum(np.bincount(owner, minlength=len(words))) * 4
        return (ids[a:b] for a, b in zip([0, *ends[:-1]], ends))

    def _look_up(self, texts: list[bytes]) -> list[bytes]:
        split = [_WORD.findall(t) for t in texts]
        known = self._known
        fresh = list(set().union(*split).difference(known))
        known.update(zip(fresh, self.best(fresh)))
        found = [b"".join(map(known.__getitem__, words)) for words in split]
        # The first words seen are the frequent ones; once there are enough, later ones are not kept.
        for word in fresh[max(0, KNOWN_WORDS - len(known) + len(fresh)) :]:
            del known[word]
        return found

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """The ids of each text, 32 bits each; a null or empty text has none."""
        group: list[bytes] = []
        held = 0
        for text in texts:
            marked = b" " + text if text else b""  # the vocabulary's words start with a space
            held += len(marked)
            if len(marked) <= GROUP_BYTES:
                group.append(marked)
            if held > GROUP_BYTES:
                yield from self._look_up(group)
                group, held = [], 0
            if len(marked) > GROUP_BYTES:
                yield b"".join(self._look_up([s])[0] for s in _sections(marked))
        yield from self._look_up(group)

    # ------------------------------------------------------------ decoding

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of an array of ids; control pieces and numbers without a piece give nothing."""
        known = ids[(ids >= 0) & (ids < len(self.bytes_of))]
        return b"".join(map(self.bytes_of.__getitem__, known.tolist()))[1:]


def _sections(text: bytes) -> Iterator[bytes]:
    start = 0
    while len(text) - start > GROUP_BYTES and (gap := _GAP.search(text, start + GROUP_BYTES)):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


def encode_text(text: Column, model: UnigramModel) -> Column:
    """``array<int>`` of piece ids; a null or empty text gives an empty array."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = list(model.encode(t.as_py() for t in texts))
        ends = np.cumsum([0, *(len(f) // 4 for f in found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return encode(text.cast("binary"))


def decode_ids(ids: Column, model: UnigramModel) -> Column:
    """The text of an array of piece ids; null gives an empty text."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        ids = rows.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        ends = np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()]).tolist()
        return pa.array([model.decode(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())

    return decode(ids).cast("string")


def encode_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``pieces`` (array of ids), ``n_pieces``, and ``decoded``, the text those ids give back.

    One row per input row.  ``decoded`` equals the text (empty for null) for
    every text, white space and characters outside the vocabulary included.
    Columns of ``docs`` with the new names are replaced.
    """
    model = UnigramModel(model_file)
    rest = docs.select(other_columns(docs, "pieces", "n_pieces", "decoded"))
    coded = rest.withColumn("pieces", encode_text(F.col(text), model))
    return coded.withColumns({"n_pieces": F.size("pieces").cast("long"), "decoded": decode_ids(F.col("pieces"), model)})


def sentencepiece_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, its piece ids, their number, and whether decoding gave the text back."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_documents(docs.select("doc_id", "text"), path)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "n_pieces", same.alias("round_trip"), "pieces")


def run_sentencepiece(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the SentencePiece vocabulary and check that it decodes to itself."""
    return sentencepiece_documents(spark.read.parquet(f"{folder}/documents.parquet"))
