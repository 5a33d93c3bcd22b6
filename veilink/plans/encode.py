"""The owner's encode job and its steps.

clean (select, drop incomplete) -> phonetic codes -> add seeded decoys ->
digests -> order that mixes decoys in -> write to the owner's own location.
Decoys are added after the phonetic step, so a decoy code is hashed as it is
and never passed through the phonetic function again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink import ATTRIBUTES, ID_COLUMN
from veilink.operators.cleaning import check_columns, drop_incomplete, select_attributes
from veilink.operators.decoys import check_noise, decoy_budget, fresh_seed, generate_decoys, inject_decoys
from veilink.operators.encoding import encode_attributes, hash_encode, phonetic_encode
from veilink.operators.ordering import mix_rows, pick_sort_attribute, with_positions
from veilink.sources.storage import ENCODED_STAGE, read_current, write_version
from veilink.sources.tables import as_text, load_table, scan_register
from veilink.functions import digest
from veilink.functions.sql_text import complete_sql, decoy_sql, encoded_sql, phonetic_sql

# Parameters of owner A's and owner B's standard encode runs.
SEED_A = "a"
SEED_B = "b"
DEFAULT_NOISE = 20
# Noise levels reported by the budget table.
BUDGET_LEVELS = (0, 10, 20, 29, 100, 1000)


def coded_rows(df: DataFrame, id_col: str, attributes: Sequence[str]) -> DataFrame:
    """Complete rows of the selected columns, attributes as phonetic codes."""
    return phonetic_encode(select_attributes(as_text(df, [id_col]), id_col, attributes), attributes)


def encode_dataset(
    df: DataFrame,
    id_col: str = ID_COLUMN,
    attributes: Sequence[str] | None = None,
    noise: int = 0,
    seed: str | None = None,
    mixed: bool = True,
    complete: int | None = None,
) -> DataFrame:
    """Encode a register: complete rows plus floor(rows * noise / 100) decoys.

    Runs one count over the cleaned rows when ``noise`` > 0 or ``mixed``, unless
    their number is given as ``complete``.  Without a seed a
    fresh random one is drawn, so two owners never produce matching decoys by
    accident.  With ``mixed`` the rows are ordered on an attribute chosen from
    the seed, which spreads decoys among real rows in the stored file.
    """
    noise = check_noise(noise)
    attrs = check_columns(df, id_col, attributes)
    seed = fresh_seed() if seed is None else seed
    coded = coded_rows(df, id_col, attrs)
    rows = complete
    if rows is None:
        rows = coded.count() if noise or mixed else 0
    n = decoy_budget(rows, noise)
    if n:
        coded = inject_decoys(coded, generate_decoys(df.sparkSession, n, seed, attrs, id_col))

    def value(attribute: str) -> Column:
        # Codes of complete rows and decoy codes are never null, so neither are
        # their digests; the coalesce only tells Catalyst so.  Without it, a join
        # on the digests gets an inferred not-null filter that recomputes every
        # phonetic code and digest below the projection.
        return F.coalesce(digest(attribute), F.lit(""))

    if mixed:
        return mix_rows(coded, pick_sort_attribute(attrs, seed), attrs, id_col, value, rows + n)
    return coded.select(id_col, *[value(a).alias(a) for a in attrs])


def owner_location(root: str, party: str) -> str:
    """Each owner writes its encoded table to a location of its own."""
    return f"{root.rstrip('/')}/{ENCODED_STAGE}/{party.lower()}"


def write_encoded(encoded: DataFrame, root: str, party: str) -> str:
    """Store an owner's encoded table as CSV with a header and no index column.

    A new version replaces the earlier table for readers; returns the location.
    """
    location = owner_location(root, party)
    write_version(encoded, location, "csv")
    return location


def read_encoded(spark: SparkSession, root: str, party: str) -> DataFrame:
    return read_current(spark, owner_location(root, party))


def decoy_budgets(df: DataFrame, levels: Sequence[int] = BUDGET_LEVELS) -> DataFrame:
    """Decoy rows per noise level for a register: (noise, clean_rows, budget)."""
    for level in levels:
        check_noise(level)
    spark = df.sparkSession
    clean = drop_incomplete(df).agg(F.count(F.lit(1))).scalar()
    table = spark.createDataFrame([(int(v),) for v in levels], "noise int")
    return table.select("noise", clean.alias("clean_rows")).select(
        "noise", "clean_rows", F.expr("(clean_rows * noise) div 100").alias("budget")
    )


# ---------------------------------------------------------------- runs


def _register(spark: SparkSession, folder: str, name: str = "register_a") -> DataFrame:
    return scan_register(load_table(spark, folder, name))


def run_scan_register(spark: SparkSession, folder: str) -> DataFrame:
    return _register(spark, folder)


def run_drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return drop_incomplete(_register(spark, folder))


def run_select_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return select_attributes(_register(spark, folder), ID_COLUMN, ["last_name", "first_name", "birth_age"])


def run_phonetic_encode(spark: SparkSession, folder: str) -> DataFrame:
    return phonetic_encode(_register(spark, folder), ATTRIBUTES)


def run_hash_encode(spark: SparkSession, folder: str) -> DataFrame:
    return hash_encode(_register(spark, folder), ATTRIBUTES)


def run_encode_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return encode_attributes(_register(spark, folder, "register_b"), ATTRIBUTES)


def run_generate_decoys(spark: SparkSession, folder: str) -> DataFrame:
    reg = _register(spark, folder)
    n = decoy_budget(drop_incomplete(reg).count(), DEFAULT_NOISE)
    return generate_decoys(spark, n, SEED_A, ATTRIBUTES, ID_COLUMN, with_index=True)


def run_inject_decoys(spark: SparkSession, folder: str) -> DataFrame:
    coded = coded_rows(_register(spark, folder), ID_COLUMN, ATTRIBUTES)
    n = decoy_budget(coded.count(), DEFAULT_NOISE)
    return inject_decoys(coded, generate_decoys(spark, n, SEED_A, ATTRIBUTES, ID_COLUMN))


def run_decoy_budget(spark: SparkSession, folder: str) -> DataFrame:
    return decoy_budgets(_register(spark, folder))


def run_encode_dataset(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Owner A's encode run: noise 20, seed 'a'; written, then read back."""
    from veilink.sources.storage import shared_root

    root = root or shared_root(spark)
    enc = encode_dataset(_register(spark, folder), ID_COLUMN, list(ATTRIBUTES), DEFAULT_NOISE, SEED_A)
    write_encoded(enc, root, "A")
    return read_encoded(spark, root, "A")


def run_mix_rows(spark: SparkSession, folder: str) -> DataFrame:
    enc = encode_dataset(_register(spark, folder), ID_COLUMN, list(ATTRIBUTES), DEFAULT_NOISE, SEED_A, mixed=False)
    order = ["first_name", *[a for a in ATTRIBUTES if a != "first_name"], ID_COLUMN]
    return with_positions(enc, order)


def run_write_encoded_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Both owners encode and write under one root; the tables are read back."""
    from veilink.sources.storage import shared_root

    root = root or shared_root(spark)
    for party, name, seed in (("A", "register_a", SEED_A), ("B", "register_b", SEED_B)):
        enc = encode_dataset(_register(spark, folder, name), ID_COLUMN, list(ATTRIBUTES), DEFAULT_NOISE, seed)
        write_encoded(enc, root, party)
    back = [read_encoded(spark, root, p).select(F.lit(p).alias("party"), ID_COLUMN, *ATTRIBUTES) for p in ("A", "B")]
    return back[0].unionByName(back[1])


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables (registered as views under their
# names) that state what the runs above return; the tests compare the two.


_ALL = [ID_COLUMN, *ATTRIBUTES]
_COMPLETE_A = f"SELECT * FROM register_a WHERE {complete_sql(_ALL)}"
_DECOY_INDEX = f"SELECT unnest(range(CAST(count(*) * 20 // 100 AS BIGINT))) AS i FROM ({_COMPLETE_A})"


def decoy_rows_sql(seed: str) -> str:
    codes = ", ".join(f"{decoy_sql(repr(seed), 'i', repr(a))} AS {a}" for a in ATTRIBUTES)
    return f"SELECT i, 'Fake Index' AS NCID, {codes} FROM ({_DECOY_INDEX})"


def encoded_table_sql(table: str, seed: str, noise: int = DEFAULT_NOISE) -> str:
    """SQL for an owner's encoded table: complete rows as digests plus decoys."""
    complete = f"SELECT * FROM {table} WHERE {complete_sql(_ALL)}"
    real = ", ".join(f"{encoded_sql(a)} AS {a}" for a in ATTRIBUTES)
    fake = ", ".join(f"sha256({a}) AS {a}" for a in ATTRIBUTES)
    index = f"SELECT unnest(range(CAST(count(*) * {int(noise)} // 100 AS BIGINT))) AS i FROM ({complete})"
    codes = ", ".join(f"{decoy_sql(repr(seed), 'i', repr(a))} AS {a}" for a in ATTRIBUTES)
    decoys = f"SELECT 'Fake Index' AS NCID, {codes} FROM ({index})"
    return f"SELECT NCID, {real} FROM ({complete}) UNION ALL SELECT NCID, {fake} FROM ({decoys})"


SCAN_REGISTER_SQL = "SELECT * FROM register_a"
DROP_INCOMPLETE_SQL = _COMPLETE_A
SELECT_ATTRIBUTES_SQL = (
    "SELECT NCID, last_name, first_name, birth_age FROM register_a "
    "WHERE NCID IS NOT NULL AND last_name IS NOT NULL AND first_name IS NOT NULL AND birth_age IS NOT NULL"
)
PHONETIC_ENCODE_SQL = "SELECT NCID, " + ", ".join(f"{phonetic_sql(a)} AS {a}" for a in ATTRIBUTES) + " FROM register_a"
HASH_ENCODE_SQL = "SELECT NCID, " + ", ".join(f"sha256({a}) AS {a}" for a in ATTRIBUTES) + " FROM register_a"
ENCODE_ATTRIBUTES_SQL = "SELECT NCID, " + ", ".join(f"{encoded_sql(a)} AS {a}" for a in ATTRIBUTES) + " FROM register_b"
GENERATE_DECOYS_SQL = decoy_rows_sql(SEED_A)
INJECT_DECOYS_SQL = (
    "SELECT NCID, " + ", ".join(f"{phonetic_sql(a)} AS {a}" for a in ATTRIBUTES) + f" FROM ({_COMPLETE_A}) "
    f"UNION ALL SELECT NCID, {', '.join(ATTRIBUTES)} FROM ({decoy_rows_sql(SEED_A)})"
)
DECOY_BUDGET_SQL = (
    "SELECT CAST(v.noise AS INTEGER) AS noise, c.clean_rows, c.clean_rows * v.noise // 100 AS budget "
    "FROM (VALUES (0), (10), (20), (29), (100), (1000)) v(noise), "
    f"(SELECT count(*) AS clean_rows FROM ({_COMPLETE_A})) c"
)
ENCODE_DATASET_SQL = encoded_table_sql("register_a", SEED_A)
MIX_ROWS_SQL = (
    "SELECT row_number() OVER (ORDER BY first_name, last_name, midl_name, street_name, res_city_desc, "
    f"birth_age, NCID) - 1 AS row_position, * FROM ({ENCODE_DATASET_SQL})"
)
WRITE_ENCODED_TABLE_SQL = (
    f"SELECT 'A' AS party, * FROM ({encoded_table_sql('register_a', SEED_A)}) "
    f"UNION ALL SELECT 'B' AS party, * FROM ({encoded_table_sql('register_b', SEED_B)})"
)
