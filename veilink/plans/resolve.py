"""The owner's resolve job: its own rows that the third party linked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from veilink import ATTRIBUTES, ID_COLUMN
from veilink.functions import packed_digest, unpacked_digest
from veilink.operators.cleaning import drop_decoys, drop_incomplete
from veilink.operators.linking import default_keys
from veilink.operators.resolving import matched_records, reconcile_left
from veilink.plans.encode import DEFAULT_NOISE, SEED_A, SEED_B, encode_dataset
from veilink.plans.link import DEFAULT_PROJECT, link_datasets, project_location, read_link_results, store_link_results
from veilink.sources.storage import RESOLVED_STAGE, read_current, shared_root, write_version
from veilink.sources.tables import load_table, scan_register
from veilink.plans.encode import encoded_table_sql
from veilink.plans.link import LINK_DATASETS_SQL

SIDES = {"A": "id_a", "B": "id_b"}


def resolve_matches(own: DataFrame, pairs: DataFrame, party: str, id_col: str = ID_COLUMN, how: str = "semi") -> DataFrame:
    """Own rows linked by the third party.

    ``how='semi'``: each linked row once (as often as stored), decoys never.
    ``how='left'``: the original form, every complete own row, repeated once
    per linked pair and kept once when unmatched, decoys removed.
    """
    side = SIDES[party.upper()]
    if how not in ("semi", "left"):
        raise ValueError("how must be 'semi' or 'left'")
    if how == "left":
        own = drop_decoys(drop_incomplete(own), id_col)
    # Digests move between tasks as bytes, which are half as long.
    digests = {c for c in default_keys(own, id_col) if isinstance(own.schema[c].dataType, StringType)}
    short = own.select(*(packed_digest(c).alias(c) if c in digests else c for c in own.columns))
    rows = matched_records(short, pairs, side, id_col) if how == "semi" else reconcile_left(short, pairs, side, id_col)
    return rows.select(*(unpacked_digest(c).alias(c) if c in digests else c for c in own.columns))


def store_resolved(rows: DataFrame, root: str, project: str, party: str) -> str:
    location = f"{project_location(root, RESOLVED_STAGE, project)}/{party.lower()}"
    write_version(rows, location, "csv")
    return location


# ---------------------------------------------------------------- runs


def _received(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, folder, "received_a"), load_table(spark, folder, "received_b")


def _stored_pairs(spark: SparkSession, a: DataFrame, b: DataFrame, root: str) -> DataFrame:
    """Link the received tables, store the pairs under the project and read them back."""
    store_link_results(link_datasets(a, b, ID_COLUMN, ATTRIBUTES), root, DEFAULT_PROJECT)
    return read_link_results(spark, root, DEFAULT_PROJECT)


def run_resolve_matches(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Owner A resolves its received table against the pairs stored in the project folder."""
    a, b = _received(spark, folder)
    root = root or shared_root(spark)
    rows = resolve_matches(a, _stored_pairs(spark, a, b, root), "A")
    return read_current(spark, store_resolved(rows, root, DEFAULT_PROJECT, "A"))


def run_resolve_matches_left(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    a, b = _received(spark, folder)
    root = root or shared_root(spark)
    rows = resolve_matches(a, _stored_pairs(spark, a, b, root), "A", how="left")
    return read_current(spark, store_resolved(rows, root, DEFAULT_PROJECT, "A"))


def run_reconcile_left(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _received(spark, folder)
    return reconcile_left(b, link_datasets(a, b, ID_COLUMN, ATTRIBUTES), "id_b")


def run_matched_records(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _received(spark, folder)
    return resolve_matches(b, link_datasets(a, b, ID_COLUMN, ATTRIBUTES), "B")


def run_resolve_clear_records(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Owner A's clear rows for the people linked after both owners encode with decoys.

    The link is stored under the project first and owner A resolves against
    the stored pairs.
    """
    reg_a = scan_register(load_table(spark, folder, "register_a"))
    reg_b = scan_register(load_table(spark, folder, "register_b"))
    root = root or shared_root(spark)
    enc_a = encode_dataset(reg_a, ID_COLUMN, list(ATTRIBUTES), DEFAULT_NOISE, SEED_A, mixed=False)
    enc_b = encode_dataset(reg_b, ID_COLUMN, list(ATTRIBUTES), DEFAULT_NOISE, SEED_B, mixed=False)
    store_link_results(link_datasets(enc_a, enc_b, ID_COLUMN, ATTRIBUTES), root, DEFAULT_PROJECT)
    pairs = read_link_results(spark, root, DEFAULT_PROJECT)
    rows = matched_records(reg_a, pairs, "id_a", ID_COLUMN)
    return read_current(spark, store_resolved(rows, root, DEFAULT_PROJECT, "A"))


# ---------------------------------------------------------------- reference SQL


_COMPLETE_RECEIVED_A = "SELECT * FROM received_a WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in ["_c0", ID_COLUMN, *ATTRIBUTES]
)
RESOLVE_MATCHES_SQL = (
    f"SELECT * FROM received_a WHERE NCID <> 'Fake Index' AND NCID IN (SELECT id_a FROM ({LINK_DATASETS_SQL}))"
)
RESOLVE_MATCHES_LEFT_SQL = (
    f"SELECT o.* FROM ({_COMPLETE_RECEIVED_A}) o LEFT JOIN (SELECT id_a FROM ({LINK_DATASETS_SQL})) p "
    "ON o.NCID = p.id_a WHERE o.NCID <> 'Fake Index'"
)
RECONCILE_LEFT_SQL = f"SELECT o.* FROM received_b o LEFT JOIN (SELECT id_b FROM ({LINK_DATASETS_SQL})) p ON o.NCID = p.id_b"
MATCHED_RECORDS_SQL = f"SELECT * FROM received_b WHERE NCID IN (SELECT id_b FROM ({LINK_DATASETS_SQL}))"
_ON6 = " AND ".join(f"a.{k} = b.{k}" for k in ATTRIBUTES)
RESOLVE_CLEAR_RECORDS_SQL = (
    "SELECT * FROM register_a WHERE NCID IN (SELECT a.NCID FROM "
    f"({encoded_table_sql('register_a', SEED_A)}) a JOIN ({encoded_table_sql('register_b', SEED_B)}) b ON {_ON6} "
    "WHERE a.NCID <> 'Fake Index' AND b.NCID <> 'Fake Index')"
)
