"""How much the encoded tables give away, seen from the party that receives them.

Digests are unsalted and the phonetic code space is small, so frequency
analysis and a dictionary of all codes are the obvious attacks; decoys help
only if they cannot be told apart from real rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink import ATTRIBUTES, DECOY_ID, ID_COLUMN
from veilink.functions import digest, phonetic_code
from veilink.functions.sql_text import phonetic_sql
from veilink.operators.metrics import ratio
from veilink.operators.ranking import for_each_name, top_k_per_group, unpivot_values
from veilink.sources.tables import as_text, load_table

# First characters of the dictionary codes, then three digits each.
CODE_FIRST = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
DICTIONARY_SIZE = len(CODE_FIRST) * 1000 + 1


def _cells(df: DataFrame, attributes: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    return unpivot_values(df, attributes, keep).where(F.col("value").isNotNull())


def digest_frequency_top(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES, k: int = 10) -> DataFrame:
    """The k most frequent digests per attribute, with their share of non-null values."""
    counts = _cells(df, attributes).groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("attribute").agg(F.sum("rows").alias("non_null"))
    top = top_k_per_group(counts, ["attribute"], [F.col("rows").desc(), F.col("value").asc()], k, ["value"])
    # One row per attribute: a bounded broadcast.
    return top.join(F.broadcast(totals), "attribute").select(
        "attribute", F.col("rank").cast("int"), F.col("value").alias("digest"), F.col("rows").cast("bigint"),
        (F.col("rows") / F.col("non_null")).alias("share"),
    )


def code_dictionary(spark: SparkSession) -> DataFrame:
    """Every code of one character (A-Z, 0-9) and three digits, plus '', with digests.

    A fixed 36,001 rows, built by ``spark.range`` and small enough to broadcast.
    """
    ids = spark.range(len(CODE_FIRST) * 1000)
    codes = ids.select(
        F.concat(
            F.substring(F.lit(CODE_FIRST), (F.col("id") / 1000).cast("int") + 1, 1),
            F.lpad((F.col("id") % 1000).cast("string"), 3, "0"),
        ).alias("code")
    ).unionByName(spark.range(1).select(F.lit("").alias("code")))
    return codes.select("code", digest("code").alias("value"))


def digest_reversal(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Per attribute: values a dictionary of all codes turns back into codes."""
    counts = _cells(df, attributes).groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.join(F.broadcast(code_dictionary(df.sparkSession)), "value", "left")
    report = found.groupBy("attribute").agg(
        F.sum("n").alias("non_null"),
        F.coalesce(F.sum(F.when(F.col("code").isNotNull(), F.col("n"))), F.lit(0)).alias("reversible"),
        F.count_distinct("code").alias("distinct_codes"),
    ).select(
        "attribute", F.col("non_null").cast("bigint"), F.col("reversible").cast("bigint"),
        ratio(F.col("reversible"), F.col("non_null")).alias("share"), F.col("distinct_codes").cast("bigint"),
    )
    return for_each_name(report, "attribute", attributes, ["non_null", "reversible", "distinct_codes"])


def k_anonymity(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """Group sizes of real rows sharing all digests (null a value of its own)."""
    groups = df.where(F.col(id_col) != F.lit(DECOY_ID)).groupBy(*attributes).agg(F.count(F.lit(1)).alias("class_size"))
    return groups.groupBy("class_size").agg(F.count(F.lit(1)).alias("classes")).select(
        F.col("class_size").cast("bigint"), F.col("classes").cast("bigint"),
        (F.col("class_size") * F.col("classes")).cast("bigint").alias("rows"),
    )


def approx_distinct(df: DataFrame, source: str, attributes: Sequence[str] = ATTRIBUTES, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per attribute, one pass."""
    one = df.agg(*[F.approx_count_distinct(F.col(a), rsd).alias(f"d{i}") for i, a in enumerate(attributes)])
    rows = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(f"d{i}").cast("double").alias("distinct_estimate")) for i, a in enumerate(attributes)])
    return one.select(F.lit(source).alias("source"), F.inline(rows))


def decoy_detectability(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """Per attribute: how many decoy values also occur in real rows, and values unique to either."""
    cells = _cells(df, attributes, [id_col]).withColumn("d", F.col(id_col) == F.lit(DECOY_ID))
    per_value = cells.groupBy("attribute", "value").agg(
        F.count_if(F.col("d")).alias("dn"), F.count_if(~F.col("d")).alias("rn")
    )
    report = per_value.groupBy("attribute").agg(
        F.sum("dn").alias("decoy_rows"),
        F.sum(F.when(F.col("rn") > 0, F.col("dn")).otherwise(0)).alias("shared"),
        F.count_if((F.col("dn") > 0) & (F.col("rn") == 0)).alias("decoy_only_values"),
        F.count_if((F.col("rn") > 0) & (F.col("dn") == 0)).alias("real_only_values"),
    ).select(
        "attribute", F.col("decoy_rows").cast("bigint"), F.col("shared").cast("bigint"),
        ratio(F.col("shared"), F.col("decoy_rows")).alias("share"),
        F.col("decoy_only_values").cast("bigint"), F.col("real_only_values").cast("bigint"),
    )
    return for_each_name(report, "attribute", attributes, ["decoy_rows", "shared", "decoy_only_values", "real_only_values"])


def phonetic_collisions(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Per attribute and code: distinct upper-cased spellings and rows."""
    cells = _cells(df, attributes).select("attribute", phonetic_code("value").alias("code"), F.upper("value").alias("u"))
    spellings = cells.groupBy("attribute", "code", "u").agg(F.count(F.lit(1)).alias("n"))
    return spellings.groupBy("attribute", "code").agg(
        F.count(F.lit(1)).cast("bigint").alias("spellings"), F.sum("n").cast("bigint").alias("rows")
    )


# ---------------------------------------------------------------- runs


def _received_a(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "received_a")


def run_digest_frequency_top(spark: SparkSession, folder: str) -> DataFrame:
    return digest_frequency_top(_received_a(spark, folder))


def run_digest_reversal_audit(spark: SparkSession, folder: str) -> DataFrame:
    return digest_reversal(_received_a(spark, folder))


def run_encoded_k_anonymity(spark: SparkSession, folder: str) -> DataFrame:
    return k_anonymity(_received_a(spark, folder))


def run_approx_distinct_digests(spark: SparkSession, folder: str) -> DataFrame:
    parts = [approx_distinct(load_table(spark, folder, n), n) for n in ("received_a", "received_b")]
    return parts[0].unionByName(parts[1])


def run_decoy_detectability(spark: SparkSession, folder: str) -> DataFrame:
    return decoy_detectability(_received_a(spark, folder))


def run_phonetic_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    return phonetic_collisions(as_text(load_table(spark, folder, "register_a")))


# ---------------------------------------------------------------- reference SQL

_UNPIVOT_A = " UNION ALL ".join(f"SELECT '{a}' AS attribute, {a} AS value, NCID FROM received_a WHERE {a} IS NOT NULL" for a in ATTRIBUTES)
DIGEST_FREQUENCY_TOP_SQL = (
    f"WITH c AS (SELECT attribute, value, count(*) AS rows FROM ({_UNPIVOT_A}) GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY rows DESC, value) AS rank, "
    "sum(rows) OVER (PARTITION BY attribute) AS total FROM c) "
    "SELECT attribute, CAST(rank AS INTEGER) AS rank, value AS digest, rows, rows / total AS share FROM r WHERE rank <= 10"
)
_DICT = (
    "SELECT sha256(code) AS value, code FROM (SELECT substr('" + CODE_FIRST + "', CAST(i // 1000 AS INTEGER) + 1, 1) || "
    "lpad(CAST(i % 1000 AS VARCHAR), 3, '0') AS code FROM (SELECT unnest(range(36000)) AS i) UNION ALL SELECT '')"
)
DIGEST_REVERSAL_AUDIT_SQL = (
    f"SELECT attribute, count(*) AS non_null, count(d.code) AS reversible, "
    "CASE WHEN count(*) = 0 THEN NULL ELSE count(d.code)::DOUBLE / count(*) END AS share, count(DISTINCT d.code) AS distinct_codes "
    f"FROM ({_UNPIVOT_A}) u LEFT JOIN ({_DICT}) d USING (value) GROUP BY attribute"
)
ENCODED_K_ANONYMITY_SQL = (
    "SELECT class_size, count(*) AS classes, class_size * count(*) AS rows FROM "
    f"(SELECT count(*) AS class_size FROM received_a WHERE NCID <> 'Fake Index' GROUP BY {', '.join(ATTRIBUTES)}) GROUP BY class_size"
)
APPROX_DISTINCT_DIGESTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, '{a}' AS attribute, CAST(count(DISTINCT {a}) AS DOUBLE) AS distinct_estimate FROM {t}"
    for t in ("received_a", "received_b")
    for a in ATTRIBUTES
)
DECOY_DETECTABILITY_SQL = (
    f"WITH u AS ({_UNPIVOT_A}), v AS (SELECT attribute, value, count(*) FILTER (WHERE NCID = 'Fake Index') AS dn, "
    "count(*) FILTER (WHERE NCID <> 'Fake Index') AS rn FROM u GROUP BY ALL) "
    "SELECT attribute, sum(dn) AS decoy_rows, sum(CASE WHEN rn > 0 THEN dn ELSE 0 END) AS shared, "
    "CASE WHEN sum(dn) = 0 THEN NULL ELSE sum(CASE WHEN rn > 0 THEN dn ELSE 0 END)::DOUBLE / sum(dn) END AS share, "
    "count(*) FILTER (WHERE dn > 0 AND rn = 0) AS decoy_only_values, count(*) FILTER (WHERE rn > 0 AND dn = 0) AS real_only_values "
    "FROM v GROUP BY attribute"
)
PHONETIC_COLLISION_REPORT_SQL = (
    "SELECT attribute, code, count(DISTINCT upper(replace(value, 'ß', 'SS'))) AS spellings, count(*) AS rows FROM ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS attribute, {phonetic_sql(a)} AS code, {a} AS value FROM register_a WHERE {a} IS NOT NULL" for a in ATTRIBUTES
    )
    + ") GROUP BY attribute, code"
)
