"""The third party's link job, and linking of registers an owner holds in clear.

The link job joins two received encoded tables on every attribute digest,
removes pairs that involve a decoy and stores the pairs, plus one view per
owner, under the project's folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink import ATTRIBUTES, ID_COLUMN, ROW_NUMBER_COLUMN
from veilink.functions import is_ascii_digits, is_digest
from veilink.operators.cleaning import drop_decoys, drop_incomplete
from veilink.operators.encoding import phonetic_encode
from veilink.operators.linking import (
    default_keys,
    drop_decoy_pairs,
    id_column_profile,
    infer_id_column,
    link_join,
    party_projection,
)
from veilink.sources.storage import LINKED_STAGE, project_folder, read_current, shared_root, stored, write_version
from veilink.sources.tables import as_text, load_table
from veilink.functions.sql_text import complete_sql, phonetic_sql

DEFAULT_PROJECT = "MyProject"


def link_datasets(
    a: DataFrame,
    b: DataFrame,
    id_col: str | None = None,
    attributes: Sequence[str] | None = None,
) -> DataFrame:
    """Pairs of real records: (id_a, id_b, digests...), decoy pairs removed.

    The ID column is the given one or is inferred from all rows of ``a``; the
    keys are every other column except the row number.
    """
    a, b = as_text(a), as_text(b)
    id_col = infer_id_column(a, id_col)
    keys = list(attributes) if attributes else default_keys(a, id_col)
    return drop_decoy_pairs(link_join(a, b, keys, id_col))


def project_location(root: str, stage: str, project: str) -> str:
    return f"{root.rstrip('/')}/{stage}/{project_folder(project)}"


def store_link_results(pairs: DataFrame, root: str, project: str, id_col: str = ID_COLUMN) -> str:
    """Write the pairs and each owner's projection under joined_data/<project>/.

    The project name is checked and lower-cased before anything is written.
    The projections are read from the stored pairs, so the link itself runs
    once.  Returns the project's location.
    """
    location = project_location(root, LINKED_STAGE, project)
    write_version(pairs, f"{location}/pairs", "csv")
    stored = read_current(pairs.sparkSession, f"{location}/pairs")
    for party in ("A", "B"):
        write_version(party_projection(stored, id_col, party), f"{location}/party_{party.lower()}", "csv")
    return location


def read_link_results(spark: SparkSession, root: str, project: str, what: str = "pairs") -> DataFrame:
    return read_current(spark, f"{project_location(root, LINKED_STAGE, project)}/{what}")


def register_codes(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """Complete rows of a clear register (no null anywhere), attributes as codes.

    Two values have equal digests exactly when they have equal codes, so
    links between registers held in clear join on the 4-character codes and
    shuffle a fraction of the bytes that 64-character digests would.
    """
    return phonetic_encode(drop_incomplete(as_text(df)).select(id_col, *attributes), attributes)


def link_registers(a: DataFrame, b: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """Row pairs of two clear registers equal on every attribute's code: (id_a, id_b)."""
    return link_join(register_codes(a, attributes, id_col), register_codes(b, attributes, id_col), attributes, id_col, keep_keys=False, short_keys=True)


def received_problems(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """Each received row with the list of its problems and a validity flag.

    Problems, in order: the row number is not ASCII digits, the ID is null or
    empty, then every attribute that is null or not a well-formed digest.
    """
    checks = [
        F.when(~F.coalesce(is_ascii_digits(ROW_NUMBER_COLUMN), F.lit(False)), F.lit(ROW_NUMBER_COLUMN)),
        F.when(F.col(id_col).isNull() | (F.col(id_col) == ""), F.lit(id_col)),
        *[F.when(~F.coalesce(is_digest(a), F.lit(False)), F.lit(a)) for a in attributes],
    ]
    problems = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(*df.columns, problems.alias("problems")).withColumn("valid", F.size("problems") == 0)


def check_received(df: DataFrame, root: str, name: str) -> DataFrame:
    """Every received row with its problems; the invalid ones also go to the quarantine table ``name``."""
    checked = stored(received_problems(df), f"checked_{name}")
    write_version(checked.where(~F.col("valid")), f"{root.rstrip('/')}/quarantine/{name}", "parquet")
    return checked


# ---------------------------------------------------------------- runs


def _received(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, folder, "received_a"), load_table(spark, folder, "received_b")


def run_link_join(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _received(spark, folder)
    return link_join(a, b, ATTRIBUTES, ID_COLUMN)


def run_link_datasets(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Link the two received tables, store the results and read the pairs back."""
    a, b = _received(spark, folder)
    root = root or shared_root(spark)
    pairs = link_datasets(a, b, ID_COLUMN, ATTRIBUTES)
    store_link_results(pairs, root, DEFAULT_PROJECT)
    return read_link_results(spark, root, DEFAULT_PROJECT)


def run_infer_id_column(spark: SparkSession, folder: str) -> DataFrame:
    a, _ = _received(spark, folder)
    return id_column_profile(a)


def run_party_projection(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _received(spark, folder)
    return party_projection(link_datasets(a, b, ID_COLUMN, ATTRIBUTES))


def run_drop_decoys(spark: SparkSession, folder: str) -> DataFrame:
    return drop_decoys(load_table(spark, folder, "received_b"))


def run_write_project_results(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    a, b = _received(spark, folder)
    root = root or shared_root(spark)
    location = store_link_results(link_datasets(a, b, ID_COLUMN, ATTRIBUTES), root, DEFAULT_PROJECT)
    rel = location[len(root.rstrip("/")) + 1 :]
    back = read_link_results(spark, root, DEFAULT_PROJECT)
    return back.select(F.lit(rel).alias("project_path"), *back.columns)


def run_validate_received(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Check every received row of owner A; invalid rows go to the quarantine table."""
    a, _ = _received(spark, folder)
    return check_received(a, root or shared_root(spark), "received_a")


def run_link_registers(spark: SparkSession, folder: str) -> DataFrame:
    return link_registers(load_table(spark, folder, "register_a"), load_table(spark, folder, "register_b"))


# ---------------------------------------------------------------- reference SQL


_ON = " AND ".join(f"a.{k} = b.{k}" for k in ATTRIBUTES)
_KEYS_A = ", ".join(f"a.{k}" for k in ATTRIBUTES)
LINK_JOIN_SQL = f"SELECT a.NCID AS id_a, b.NCID AS id_b, {_KEYS_A} FROM received_a a JOIN received_b b ON {_ON}"
LINK_DATASETS_SQL = f"SELECT * FROM ({LINK_JOIN_SQL}) WHERE id_a <> 'Fake Index' AND id_b <> 'Fake Index'"
INFER_ID_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, "
    f"count(*) FILTER (WHERE regexp_full_match({c}, '[0-9a-f]{{64}}')) AS digest_like, "
    f"count(*) FILTER (WHERE regexp_full_match({c}, '[0-9a-f]{{64}}')) < count({c}) AS candidate FROM received_a"
    for c in [ID_COLUMN, *ATTRIBUTES]
)
PARTY_PROJECTION_SQL = (
    f"SELECT 'A' AS party, id_a AS NCID, {', '.join(ATTRIBUTES)} FROM ({LINK_DATASETS_SQL}) "
    f"UNION ALL SELECT 'B' AS party, id_b AS NCID, {', '.join(ATTRIBUTES)} FROM ({LINK_DATASETS_SQL})"
)
DROP_DECOYS_SQL = "SELECT * FROM received_b WHERE NCID <> 'Fake Index'"
WRITE_PROJECT_RESULTS_SQL = f"SELECT 'joined_data/myproject' AS project_path, * FROM ({LINK_DATASETS_SQL})"
_ATTR_PROBLEMS = ", ".join(
    f"CASE WHEN {a} IS NULL OR NOT regexp_full_match({a}, '[0-9a-f]{{64}}') THEN '{a}' END" for a in ATTRIBUTES
)


def validated_sql(table: str) -> str:
    return (
        "SELECT *, len(problems) = 0 AS valid FROM (SELECT *, list_filter(["
        "CASE WHEN NOT coalesce(regexp_full_match(_c0, '[0-9]+'), false) THEN '_c0' END, "
        "CASE WHEN NCID IS NULL OR NCID = '' THEN 'NCID' END, "
        f"{_ATTR_PROBLEMS}], lambda x: x IS NOT NULL) AS problems FROM {table})"
    )


VALIDATE_RECEIVED_SQL = validated_sql("received_a")


def _codes_sql(table: str) -> str:
    cols = [ID_COLUMN, *ATTRIBUTES]
    codes = ", ".join(f"{phonetic_sql(a)} AS {a}" for a in ATTRIBUTES)
    return f"SELECT NCID, {codes} FROM {table} WHERE {complete_sql(cols)}"


REGISTER_PAIRS_SQL = (
    f"SELECT a.NCID AS id_a, b.NCID AS id_b, {_KEYS_A} FROM ({_codes_sql('register_a')}) a "
    f"JOIN ({_codes_sql('register_b')}) b ON {_ON}"
)
LINK_REGISTERS_SQL = f"SELECT id_a, id_b FROM ({REGISTER_PAIRS_SQL})"
