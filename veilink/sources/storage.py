"""Where jobs store their tables, and how a table is replaced.

A stored table lives at a *location*.  Each write goes to a fresh version
folder ``<location>/data/<version>`` and is then committed by appending one row
to ``<location>/_commits``.  Readers take the latest committed version.  A
rewrite therefore replaces the table for every reader, nothing is ever
deleted, a job stopped halfway leaves the previous version current, and a
rerun simply commits again.  Older versions can be pruned by the operator of
the storage when no reader needs them.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.sources.tables import read_csv_table

_COMMIT_SCHEMA = "version string, committed_at timestamp, fmt string, columns array<string>"
_BATCH_SCHEMA = "attempt string, committed_at timestamp"
# Project subfolders used by the link and resolve jobs.
LINKED_STAGE = "joined_data"
RESOLVED_STAGE = "matched_data"
ENCODED_STAGE = "pretransformed_data"


class UnsafeProjectName(ValueError):
    """A project name that is empty or could leave its storage folder."""


def _unsafe(name: str | None) -> bool:
    return name is None or name == "" or "/" in name or "\\" in name or ".." in name


def project_folder(name: str | None) -> str:
    """Folder name of a project: the name lower-cased, for writing and reading.

    Names that are empty or contain '/', '\\' or '..' are refused, so that a
    project can never address a path outside its stage folder.
    """
    if _unsafe(name):
        raise UnsafeProjectName(f"unsafe project name: {name!r}")
    return name.lower()


def project_path_column(name: Column) -> Column:
    """Column form of :func:`project_folder`: the path, or null when refused.

    Spark's ``lower`` applies full Unicode lower-casing, like Python's.
    """
    unsafe = (
        name.isNull()
        | (name == "")
        | F.contains(name, F.lit("/"))
        | F.contains(name, F.lit("\\"))
        | F.contains(name, F.lit(".."))
    )
    return F.when(~unsafe, F.lower(name))


def checkpoint_base(spark: SparkSession) -> str:
    """The session's checkpoint folder, which on a cluster is shared storage.

    Taken from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``).
    Only a local-mode session without one gets a fresh temporary folder;
    anywhere else a missing setting raises, since a machine-local folder
    would not survive the loss of that machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir (or veilink.storage.root) to shared storage")
    base = tempfile.mkdtemp(prefix="veilink-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def shared_root(spark: SparkSession, subfolder: str = "veilink") -> str:
    """A folder for this run's tables under the session's shared storage.

    The session's ``veilink.storage.root`` wins; otherwise the checkpoint
    folder of :func:`checkpoint_base`.  Each call returns a new, unique
    subfolder, so runs never touch each other.
    """
    base = spark.conf.get("veilink.storage.root", None) or checkpoint_base(spark)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base.rstrip('/')}/{subfolder}/{stamp}-{uuid.uuid4().hex[:12]}"


def literal_path(path: str) -> str:
    """``path`` for Spark's readers, which would take ``{}[]*?`` and backslashes as patterns."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", path)


def stored(df: DataFrame, name: str = "part", folder: str | None = None) -> DataFrame:
    """``df`` written to shared storage and read back: computed once, and safe when executors are lost.

    The table read back has no partitioning of its own, so a later join
    shuffles both sides and Spark can split hot keys.
    """
    path = f"{folder or shared_root(df.sparkSession, name)}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def _writer(df: DataFrame, fmt: str):
    w = df.write.mode("errorifexists")
    if fmt == "csv":
        w = (
            w.option("header", True)
            .option("compression", "gzip")
            .option("escape", '"')
            .option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    elif fmt == "parquet":
        w = w.option("compression", "zstd")  # Half the size of the default for digests.
    return w.format(fmt)


def write_version(df: DataFrame, location: str, fmt: str = "csv") -> str:
    """Write ``df`` as a new version of the table at ``location`` and commit it.

    CSV gets a header and no index column; values round-trip exactly.  Its
    files are gzipped, which halves the digests they mostly consist of; each
    is read by one task with or without that.
    Returns the version id.
    """
    spark = df.sparkSession
    now = _dt.datetime.now(_dt.timezone.utc)
    version = f"{now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    _writer(df, fmt).save(f"{location}/data/{version}")
    spark.createDataFrame([(version, now, fmt, df.columns)], _COMMIT_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(f"{location}/_commits")
    return version


def current_version(spark: SparkSession, location: str) -> tuple[str, str, list[str]]:
    """(version, format, column names) of the latest commit at ``location``."""
    row = (
        spark.read.parquet(literal_path(f"{location}/_commits"))
        .orderBy(F.col("committed_at").desc(), F.col("version").desc())
        .limit(1)
        .collect()
    )
    if not row:
        raise FileNotFoundError(f"no committed table at {location}")
    return row[0]["version"], row[0]["fmt"], row[0]["columns"]


def read_current(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest committed version of the table at ``location``."""
    version, fmt, columns = current_version(spark, location)
    path = literal_path(f"{location}/data/{version}")
    if fmt == "csv":
        return read_csv_table(spark, path, columns=columns)
    return spark.read.format(fmt).load(path)


# ---------------------------------------------------------------- micro-batches


def _last_attempt() -> Column:
    return F.max_by("attempt", F.struct("committed_at", "attempt")).alias("attempt")


def write_batch(df: DataFrame, location: str, batch_id: int, fmt: str = "parquet") -> str:
    """Write micro-batch ``batch_id`` of a stream into the table at ``location``.

    The rows go to a fresh attempt folder ``data/batch=<id>/attempt=<a>``, then
    one row with the attempt is appended to ``<location>/_batches/batch=<id>``.  A batch
    replayed after a failure writes and commits a new attempt; readers take
    the last commit of each batch, so a replay replaces its earlier attempt,
    an attempt stopped before its commit is never read, and nothing is
    deleted.  Returns the attempt id.
    """
    spark = df.sparkSession
    attempt = f"a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).save(f"{location}/data/batch={int(batch_id)}/attempt={attempt}")
    spark.createDataFrame([(attempt, _dt.datetime.now(_dt.timezone.utc))], _BATCH_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(f"{location}/_batches/batch={int(batch_id)}")
    return attempt


def read_batches(
    spark: SparkSession, location: str, fmt: str = "parquet", schema: str | None = None, keep_batch: bool = False
) -> DataFrame:
    """The rows of every committed micro-batch at ``location``, each batch once.

    The choice of attempts is a semi-join with the commit log, so no list of
    batches passes through the Spark driver.  ``schema`` names the columns
    when every committed batch may be empty; ``keep_batch`` keeps the batch
    id as a column ``batch``.
    """
    current = (
        spark.read.parquet(literal_path(f"{location}/_batches"))
        .groupBy("batch")
        .agg(_last_attempt())
        .select(F.col("batch").cast("bigint").alias("batch"), "attempt")
    )
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(f"{schema}, batch bigint, attempt string")
    data = reader.load(literal_path(f"{location}/data")).withColumn("batch", F.col("batch").cast("bigint"))
    out = data.join(current, ["batch", "attempt"], "left_semi").drop("attempt")
    return out if keep_batch else out.drop("batch")


def read_batch(spark: SparkSession, location: str, batch_id: int, schema: str, fmt: str = "parquet") -> DataFrame:
    """The rows of one committed micro-batch; no other batch's files or commits are read."""
    commits = spark.read.schema(_BATCH_SCHEMA).parquet(literal_path(f"{location}/_batches/batch={int(batch_id)}"))
    attempt = commits.agg(_last_attempt()).first()["attempt"]
    path = literal_path(f"{location}/data/batch={int(batch_id)}/attempt={attempt}")
    return spark.read.format(fmt).schema(schema).load(path)


def last_batch(spark: SparkSession, location: str) -> int:
    """The number of the latest committed micro-batch."""
    return spark.read.parquet(literal_path(f"{location}/_batches")).agg(F.max("batch").alias("batch")).first()["batch"]
