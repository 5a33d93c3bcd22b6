"""What a keyed upload gives away to someone who has a similar register but not the key.

Keyed digests cannot be looked up in a dictionary, but frequent codes stay
frequent.  The attacker ranks the digests of an upload and the codes of a
register of their own, and takes each digest for the code of the same rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilink import ATTRIBUTES, ID_COLUMN
from veilink.functions.sql_text import complete_sql, phonetic_sql
from veilink.operators.metrics import ratio
from veilink.operators.ranking import for_each_name, unpivot_values
from veilink.plans.hidden import secret_digest
from veilink.plans.link import register_codes
from veilink.plans.similar import SHARED_KEY
from veilink.sources.tables import load_table


def ranked_values(df: DataFrame, attributes: Sequence[str], value: str, rows: str) -> DataFrame:
    """(attribute, value, rows, rank): each attribute's distinct values, the most frequent first, ties by value.

    Values are phonetic codes or their digests, so an attribute has some ten
    thousands of them however many rows there are; only these are ranked.
    """
    counts = unpivot_values(df, attributes, value=value).groupBy("attribute", value).agg(F.count(F.lit(1)).alias(rows))
    order = Window.partitionBy("attribute").orderBy(F.desc(rows), value)
    return counts.withColumn("rank", F.row_number().over(order))


def frequency_attack(upload: DataFrame, known_codes: DataFrame, key: str, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Per attribute, how many digests and rows of ``upload`` an attacker with ``known_codes`` reads.

    The owners run this audit: only with their key can it be told whether a
    guess is right.
    """
    guesses = ranked_values(known_codes, attributes, "code", "known_rows").select("attribute", "rank", "code")
    met = ranked_values(upload, attributes, "digest", "n").join(guesses, ["attribute", "rank"], "left")
    read = F.coalesce(secret_digest(key, F.col("code")) == F.col("digest"), F.lit(False)) & F.col("code").isNotNull()
    found = met.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("digests"),
        F.count_if(read).alias("digests_read"),
        F.sum("n").alias("rows"),
        F.sum(F.when(read, F.col("n")).otherwise(0)).alias("rows_read"),
    )
    every = for_each_name(found, "attribute", attributes, ["digests", "digests_read", "rows", "rows_read"])
    return every.withColumn("share", ratio(F.col("rows_read"), F.col("rows")))


def run_frequency_attack_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Owner B's keyed upload, attacked by someone who has owner A's register."""
    a, b = (register_codes(load_table(spark, folder, f"register_{p}")) for p in "ab")
    upload = b.select(*(secret_digest(SHARED_KEY, F.col(c)).alias(c) for c in ATTRIBUTES))
    return frequency_attack(upload, a, SHARED_KEY)


# ---------------------------------------------------------------- reference SQL


def _attribute_sql(name: str) -> str:
    def ranked(party: str, value: str) -> str:
        complete = complete_sql([ID_COLUMN, *ATTRIBUTES])
        counts = f"SELECT {value} AS v, any_value({phonetic_sql(name)}) AS code, count(*) AS n FROM register_{party} WHERE {complete} GROUP BY 1"
        return f"(SELECT *, row_number() OVER (ORDER BY n DESC, v) AS rank FROM ({counts}))"

    keyed = f"sha256('{SHARED_KEY}|' || {phonetic_sql(name)})"
    return (
        f"SELECT '{name}' AS attribute, count(*) AS digests, count(*) FILTER (a.code = b.code) AS digests_read, "
        "CAST(coalesce(sum(b.n), 0) AS BIGINT) AS rows, CAST(coalesce(sum(b.n) FILTER (a.code = b.code), 0) AS BIGINT) AS rows_read "
        f"FROM {ranked('b', keyed)} b LEFT JOIN {ranked('a', phonetic_sql(name))} a USING (rank)"
    )


FREQUENCY_ATTACK_AUDIT_SQL = (
    f"SELECT *, CASE WHEN rows > 0 THEN rows_read / rows END AS share FROM ({' UNION ALL '.join(map(_attribute_sql, ATTRIBUTES))})"
)
