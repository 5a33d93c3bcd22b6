"""The third party's intake: both uploads checked, valid rows linked, every row accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink import ATTRIBUTES, DECOY_ID, ID_COLUMN, ROW_NUMBER_COLUMN
from veilink.operators.linking import digests_key, key_counts
from veilink.plans.link import DEFAULT_PROJECT, check_received, link_datasets, store_link_results, validated_sql
from veilink.sources.storage import shared_root, stored
from veilink.sources.tables import load_table


def row_outcomes(checked: DataFrame, others: DataFrame, party: str) -> DataFrame:
    """What became of each row that ``party`` sent: refused, decoy, linked or unlinked, and its number of partners.

    Both tables are checked uploads.  Partners are valid rows of ``others``
    that are no decoys and agree on every digest.
    """
    real = F.col("valid") & (F.col(ID_COLUMN) != DECOY_ID)
    key = digests_key(ATTRIBUTES).alias("_key")
    partners = stored(key_counts(others.where(real).select(key), ["_key"], name="partners"), f"partners_{party.lower()}")
    linkable = checked.where(real).select("*", key).join(partners, "_key", "left").drop("_key")
    others_of_party = checked.where(~F.coalesce(real, F.lit(False))).withColumn("partners", F.lit(None).cast("bigint"))
    outcome = (
        F.when(~F.col("valid"), "refused")
        .when(F.col(ID_COLUMN) == DECOY_ID, "decoy")
        .when(F.col("partners").isNotNull(), "linked")
        .otherwise("unlinked")
    )
    return linkable.unionByName(others_of_party).select(
        F.lit(party).alias("party"),
        ROW_NUMBER_COLUMN,
        ID_COLUMN,
        outcome.alias("outcome"),
        F.coalesce("partners", F.lit(0).cast("bigint")).alias("partners"),
    )


def run_link_checked_uploads(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Quarantine invalid rows of both uploads, store the links of the valid ones, and account for every row."""
    root = root or shared_root(spark)
    a, b = (check_received(load_table(spark, folder, name), root, name) for name in ("received_a", "received_b"))
    valid = [upload.where("valid").drop("problems", "valid") for upload in (a, b)]
    store_link_results(link_datasets(*valid, ID_COLUMN, ATTRIBUTES), root, DEFAULT_PROJECT)
    return row_outcomes(a, b, "A").unionByName(row_outcomes(b, a, "B"))


# ---------------------------------------------------------------- reference SQL

_KEYS = ", ".join(ATTRIBUTES)


def _outcomes_sql(party: str, own: str, other: str) -> str:
    partners = f"SELECT {_KEYS}, count(*) AS n FROM ({validated_sql(other)}) WHERE valid AND NCID <> 'Fake Index' GROUP BY ALL"
    return (
        f"SELECT '{party}' AS party, _c0, NCID, CASE WHEN NOT valid THEN 'refused' WHEN NCID = 'Fake Index' THEN 'decoy' "
        "WHEN n > 0 THEN 'linked' ELSE 'unlinked' END AS outcome, "
        "CASE WHEN valid AND NCID <> 'Fake Index' THEN coalesce(n, 0) ELSE 0 END AS partners "
        f"FROM ({validated_sql(own)}) LEFT JOIN ({partners}) USING ({_KEYS})"
    )


LINK_CHECKED_UPLOADS_SQL = (
    f"{_outcomes_sql('A', 'received_a', 'received_b')} UNION ALL {_outcomes_sql('B', 'received_b', 'received_a')}"
)
