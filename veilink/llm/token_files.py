"""Token ids as flat binary files for training, written and read by Spark tasks.

A token dataset is a folder of parts in document order.  A part is three
files: ``.ids`` (little-endian unsigned integers, 16 bits wide where the
vocabulary allows it, else 32), ``.offsets`` (64-bit: where each document
starts, and the end) and ``.docs`` (the 64-bit document ids).  ``manifest``
is a Parquet table with a row per part and the number of tokens before it, so
the place of any document in the whole stream is known without reading others.

A task writes under a name of its own, and only parts whose task succeeded
enter the manifest: retried, repeated or lost tasks leave unused files but
never a wrong dataset.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from veilink.llm.pieces import PieceCodes
from veilink.sources.storage import shared_root

#: Stands for a null document id in ``.docs`` files; it sorts first, as nulls do.
NO_ID = np.iinfo(np.int64).min
_PART = "part long, name string, n_docs long, n_tokens long, width long"


@lru_cache(maxsize=4)
def _encoder(path: str, width: int) -> PieceCodes:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    tokenizer = Tokenizer.from_file(path)

    def encode(pieces: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(e.ids, f"<u{width}").tobytes() for e in found]

    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return PieceCodes(encode, dict(zip(specials, encode(specials))))


def _id_width(path: str) -> int:
    return 2 if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else 4


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text and write the dataset to ``folder``, which all machines must share.

    Documents follow each other by ascending ``doc_id`` (null ids first;
    rows with the same id stay together, each one a document), each ended by
    ``end_id``; a null text is empty.  Other columns are ignored.
    """
    width = _id_width(tokenizer)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name, end = f"part-{part:06d}-{uuid.uuid4().hex}", np.array([end_id], f"<u{width}").tobytes()
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        with store.open_output_stream(f"{base}/{name}.ids") as out:
            for batch in batches:
                ids.append(batch["doc_id"].to_numpy(np.int64))
                length, last = np.ones(len(batch), np.int64), 0
                for i, codes in _encoder(tokenizer, width).values(batch["text"]):
                    out.write(end * (i - last))
                    last = i
                    encoded = b"".join(codes)
                    length[i] += len(encoded) // width
                    out.write(encoded)
                out.write(end * (len(batch) - last))
                lengths.append(length)
        if not ids:
            return
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype("<i8")
        for kind, data in (("offsets", offsets), ("docs", np.concatenate(ids).astype("<i8"))):
            with store.open_output_stream(f"{base}/{name}.{kind}") as out:
                out.write(data.tobytes())
        yield pd.DataFrame([[part, name, len(offsets) - 1, offsets[-1], width]], columns=["part", "name", "n_docs", "n_tokens", "width"])

    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    # Null ids travel as a number: pandas would turn whole numbers beside nulls into fractions.
    ids = F.coalesce(F.col(doc_id).cast("long"), F.lit(int(NO_ID)))
    rows = docs.select(ids.alias("doc_id"), F.col(text).cast("string").alias("text"))
    parts = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(write, _PART)
    # One row per file comes to the Spark driver, however many documents there are.
    found = parts.toPandas().sort_values("part")
    found["start"] = found["n_tokens"].cumsum() - found["n_tokens"]
    docs.sparkSession.createDataFrame(found.astype(object).values.tolist(), f"{_PART}, start long").coalesce(1).write.parquet(f"{folder}/manifest")


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """The file as an array: memory-mapped on a mounted folder, else read from its store."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def map_token_files(
    spark: SparkSession, folder: str, each: Callable[[np.ndarray], tuple], schema: str
) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and what ``each`` makes of the document's ids (columns ``schema``).

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes
    the end id.  Each part is memory-mapped by one task.
    """
    names = [c.split()[0] for c in schema.split(",")]
    columns = ["doc_id", "start", "n_tokens", *names]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for part in (p for batch in batches for p in batch.itertuples()):
            ids = _mapped(store, f"{base}/{part.name}.ids", f"<u{part.width}")
            offsets = _mapped(store, f"{base}/{part.name}.offsets", "<i8")
            docs = _mapped(store, f"{base}/{part.name}.docs", "<i8")
            for low in range(0, part.n_docs, 10_000):
                at = offsets[low : low + 10_001]
                found = [each(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
                out = pd.DataFrame(found, columns=names)
                out.insert(0, "doc_id", pd.Series(docs[low : low + 10_000], dtype="Int64").replace(NO_ID, pd.NA))
                out.insert(1, "start", part.start + at[:-1])
                out.insert(2, "n_tokens", np.diff(at))
                yield out[columns]

    manifest = spark.read.parquet(f"{folder}/manifest")
    spread = manifest.repartitionByRange(max(1, manifest.count()), "part")
    return spread.mapInPandas(read, f"doc_id long, start long, n_tokens long, {schema}")


def _checksum(ids: np.ndarray) -> tuple[int]:
    return (zlib.crc32(ids.astype("<u4").tobytes()),)


def run_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and return where each one lies, with a checksum of its ids as read back."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = shared_root(spark, "tokens")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), out, path)
    return map_token_files(spark, out, _checksum, "ids_crc32 long")
