"""A case small enough to check by hand, and the edge cases of each step.

The people below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from veilink import ATTRIBUTES, DECOY_ID
from veilink.operators.cleaning import drop_incomplete, select_attributes
from veilink.operators.decoys import check_noise, decoy_budget, generate_decoys, inject_decoys
from veilink.operators.encoding import phonetic_encode
from veilink.operators.linking import infer_id_column, link_join
from veilink.operators.metrics import linkage_metrics
from veilink.plans.encode import encode_dataset
from veilink.plans.link import link_datasets, link_registers
from veilink.plans.quality import raw_shared_ids, subset_metrics, subsets_of_interest
from veilink.plans.resolve import resolve_matches
from veilink.sources.storage import UnsafeProjectName, project_folder, read_current, write_version
from veilink.sources.tables import as_text

COLS = "NCID string, last_name string, first_name string, midl_name string, street_name string, res_city_desc string, birth_age string"
PARTY_A = [
    ("AA1", "SMITH", "ROBERT", "LEE", "MAIN", "DURHAM", "45"),
    ("AA2", "JONES", "CATHERINE", "ANN", "OAK", "RALEIGH", "31"),
    ("AA3", "BROWN", "JAMES", None, "PINE", "CARY", "52"),
    ("AA4", "MILLER", "JOHN", "PAUL", "5TH AVE", "APEX", "60"),
    ("AA5", "DAVIS", "MARY", "JO", "ELM", "WILSON", "28"),
]
PARTY_B = [
    ("AA9", "MUELLER", "JANE", "POLLY", "5TH AVE", "APEX", "67"),
    ("AA4", "MILLER", "JON", "PAUL", "5TH AVE", "APEX", "60"),
    ("AA3", "BROWN", "JAMES", "EARL", "PINE", "CARY", "52"),
    ("AA2", "JONES", "KATHERINE", "ANN", "OAK", "RALEIGH", "31"),
    ("AA1", "Smyth", "Robert", "Lee", "Main", "Durham", "46"),
]


@pytest.fixture()
def parties(spark):
    return spark.createDataFrame(PARTY_A, COLS), spark.createDataFrame(PARTY_B, COLS)


def _ids(df, col="NCID"):
    return sorted(r[col] for r in df.collect())


def test_golden_case(parties):
    a, b = parties
    assert _ids(drop_incomplete(a)) == ["AA1", "AA2", "AA4", "AA5"]
    ea = encode_dataset(a, "NCID", noise=0, seed="x", mixed=False)
    eb = encode_dataset(b, "NCID", noise=0, seed="y", mixed=False)
    pairs = link_datasets(ea, eb, "NCID")
    assert sorted((r["id_a"], r["id_b"]) for r in pairs.collect()) == [("AA1", "AA1"), ("AA4", "AA4"), ("AA4", "AA9")]
    assert _ids(resolve_matches(ea, pairs, "A", how="left")) == ["AA1", "AA2", "AA4", "AA4", "AA5"]
    assert _ids(resolve_matches(ea, pairs, "A")) == ["AA1", "AA4"]
    assert _ids(resolve_matches(eb, pairs, "B")) == ["AA1", "AA4", "AA9"]
    m = linkage_metrics(ea, eb, ATTRIBUTES, size=5, true_ids=raw_shared_ids(a, b)).first()
    assert (m["size"], m["total_matches"], m["TP"], m["FP"]) == (5, 3, 2, 1)
    assert m["precision"] == pytest.approx(2 / 3) and m["recall"] == pytest.approx(2 / 4)


def test_one_reading_counts_rows_complete_rows_and_shared_ids(spark, parties):
    """Null and repeated IDs, rows that are not complete, and values that are not a number."""
    a, b = parties
    odd = [(None, "SMITH", "ROBERT", "LEE", "MAIN", "DURHAM", "45"), PARTY_A[0], ("AA9", None, None, None, None, None, None)]
    a = a.unionByName(spark.createDataFrame(odd, COLS)).withColumn("birth_age", F.when(F.col("NCID") == "AA5", "NaN").otherwise(F.col("birth_age")).cast("double"))
    found = raw_shared_ids(a, b, attributes=ATTRIBUTES).first()
    assert found.asDict() == {"true": 5, "rows_a": 8, "rows_b": 5, "complete_a": 4, "complete_b": 5}
    assert found["complete_a"] == select_attributes(a, "NCID", ATTRIBUTES).count()
    assert raw_shared_ids(a, b).collect() == [(5,)]
    assert raw_shared_ids(a.limit(0), b.limit(0), attributes=ATTRIBUTES).collect() == [(0, 0, 0, 0, 0)]


def test_subset_pairs_are_those_of_plain_comparison(spark, parties):
    """With null IDs, null and empty values, and repeated rows."""
    odd = [(None, "SMITH", "ROBERT", "LEE", "MAIN", "DURHAM", "45"), PARTY_A[0], PARTY_A[2], ("AA7", "", None, "LEE", "", "CARY", "52")]
    a, b = (df.unionByName(spark.createDataFrame(odd, COLS)) for df in parties)
    rows_a, rows_b = (phonetic_encode(df, ATTRIBUTES).where("NCID IS NOT NULL").collect() for df in (a, b))
    expected = {}
    for s in subsets_of_interest():
        equal = [x["NCID"] == y["NCID"] for x in rows_a for y in rows_b if all(x[c] is not None and x[c] == y[c] for c in s)]
        expected["+".join(s)] = (len(equal), sum(equal))
    assert {r["subset"]: (r["pairs"], r["TP"]) for r in subset_metrics(a, b).collect()} == expected


def test_no_pairs_gives_null_precision(spark, parties):
    a, _ = parties
    other = spark.createDataFrame([("ZZ1", "X", "Y", "Z", "W", "V", "1")], COLS)
    m = linkage_metrics(encode_dataset(a, noise=0, seed="x"), encode_dataset(other, noise=0, seed="y"), ATTRIBUTES).first()
    assert m["total_matches"] == 0 and m["precision"] is None


def test_noise_checks_and_budget(spark, parties):
    a, _ = parties
    for bad in (-1, 1001, None, 2.5):
        with pytest.raises(ValueError):
            check_noise(bad)
    assert decoy_budget(100, 29) == 29
    assert decoy_budget(3, 10) == 0
    assert encode_dataset(a, "NCID", noise=0, seed="s").count() == 4
    with pytest.raises(ValueError):
        encode_dataset(a, "ncid", noise=10, seed="s")


def test_decoys_spread_over_codes(spark):
    d = generate_decoys(spark, 1000, "a", ["last_name"], "NCID")
    assert d.select("last_name").distinct().count() > 500
    assert d.where(~F.col("last_name").rlike("^[A-Y][0-5]{3}$")).count() == 0


def test_sentinel_lands_in_the_id_column(spark):
    coded = spark.createDataFrame([("1", "Anna", "Oslo")], "zid string, name string, city string")
    out = inject_decoys(coded, generate_decoys(spark, 3, "s", ["name", "city"], "zid"))
    assert out.where(F.col("zid") == DECOY_ID).count() == 3


def test_seeds_reproduce_and_differ(spark):
    one = generate_decoys(spark, 50, "a", ATTRIBUTES).collect()
    assert one == generate_decoys(spark, 50, "a", ATTRIBUTES).repartition(7).orderBy(ATTRIBUTES[0]).collect() or sorted(
        one
    ) == sorted(generate_decoys(spark, 50, "a", ATTRIBUTES).repartition(7).collect())
    assert sorted(one) != sorted(generate_decoys(spark, 50, "b", ATTRIBUTES).collect())


def test_selection_keeps_rows_with_nulls_elsewhere(parties):
    a, _ = parties
    assert select_attributes(a, "NCID", ["last_name"]).count() == 5
    with pytest.raises(ValueError):
        select_attributes(a, "NCID", ["email"])


def test_infer_id_column(spark, parties):
    a, b = parties
    ea = encode_dataset(a, noise=10, seed="x")
    assert infer_id_column(ea) == "NCID"
    assert infer_id_column(ea, "NCID") == "NCID"
    digests = ea.drop("NCID")
    with pytest.raises(ValueError):
        infer_id_column(digests)
    with pytest.raises(ValueError):
        infer_id_column(a)
    with pytest.raises(ValueError):
        infer_id_column(spark.createDataFrame([], COLS))


def test_row_number_column_is_never_a_key(spark, parties):
    a, b = parties
    ea = encode_dataset(a, noise=0, seed="x", mixed=False).withColumn("_c0", F.monotonically_increasing_id().cast("string"))
    eb = encode_dataset(b, noise=0, seed="y", mixed=False).withColumn("_c0", (F.lit(100) - F.monotonically_increasing_id()).cast("string"))
    assert link_datasets(ea, eb).count() == 3


def test_repeats_multiply(spark):
    a = spark.createDataFrame([("1", "k")] * 2, "NCID string, x string")
    b = spark.createDataFrame([("2", "k")] * 3, "NCID string, x string")
    assert link_join(a, b, ["x"]).count() == 6


def test_numeric_ids_become_text(spark):
    df = spark.createDataFrame([(7, "x")], "NCID bigint, last_name string")
    assert as_text(df).schema["NCID"].dataType.simpleString() == "string"


def test_project_paths(tmp_path, spark):
    assert project_folder("MyProject") == "myproject"
    for bad in ("", "../x", "x/results", "a\\b", None):
        with pytest.raises(UnsafeProjectName):
            project_folder(bad)
    loc = str(tmp_path / "t")
    write_version(spark.createDataFrame([("007", "")], "NCID string, v string"), loc, "csv")
    row = read_current(spark, loc).first()
    assert row["NCID"] == "007" and row["v"] == ""
    write_version(spark.createDataFrame([("008", "x")], "NCID string, v string"), loc, "csv")
    assert [r["NCID"] for r in read_current(spark, loc).collect()] == ["008"]


def test_swapping_registers_swaps_pairs(spark, parties):
    a, b = parties
    ab = sorted((r["id_a"], r["id_b"]) for r in link_registers(a, b).collect())
    ba = sorted((r["id_b"], r["id_a"]) for r in link_registers(b, a).collect())
    assert ab == ba
