"""Properties: the phonetic code against a plain-Python statement of the rule,
and results that must not depend on partitioning, case or noise."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import SMALL
from veilink import ATTRIBUTES, DECOY_ID
from veilink.functions import phonetic_code
from veilink.operators.linking import link_join
from veilink.plans.encode import encode_dataset
from veilink.plans.link import link_registers
from veilink.sources.tables import load_table

GROUPS = {"BFPV": "1", "CGJKQSXZ": "2", "DT": "3", "L": "4", "MN": "5", "R": "6"}
DIGIT = {ch: d for letters, d in GROUPS.items() for ch in letters}


def reference_code(v: str | None) -> str | None:
    """The rule in words: digits per letter, H/W after the first dropped,
    runs collapsed, first digit dropped, zeros dropped, padded to three."""
    if v is None:
        return None
    if v == "":
        return ""
    u = v.upper()
    digits = [DIGIT.get(ch, "0") for i, ch in enumerate(u) if not (i > 0 and ch in "HW")]
    runs = [d for i, d in enumerate(digits) if i == 0 or d != digits[i - 1]]
    return u[0] + ("".join(runs[1:]).replace("0", "") + "000")[:3]


ALPHABET = "ABCDEHIJKLMNOPRSTUVWXYZabcdehlmnorstwyz0123456789 '-.ÉéÑñÖößÜ"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40))
def test_phonetic_code_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["c"] for r in df.select(phonetic_code("v").alias("c")).collect()]
    assert got == [reference_code(v) for v in values]


def test_case_never_matters(spark):
    df = load_table(spark, SMALL, "register_a").select(F.col("last_name").alias("v")).where("v IS NOT NULL")
    bad = df.where(phonetic_code("v") != phonetic_code(F.lower("v"))).count()
    assert bad == 0


def test_results_do_not_depend_on_partitioning(spark):
    reg = load_table(spark, SMALL, "register_a")
    one = sorted(encode_dataset(reg, noise=20, seed="a", mixed=False).collect())
    many = sorted(encode_dataset(reg.repartition(13), noise=20, seed="a", mixed=False).collect())
    assert one == many


def test_noise_never_changes_real_pairs(spark):
    a, b = load_table(spark, SMALL, "register_a"), load_table(spark, SMALL, "register_b")

    def real_pairs(noise):
        ea = encode_dataset(a, noise=noise, seed="a", mixed=False)
        eb = encode_dataset(b, noise=noise, seed="b", mixed=False)
        p = link_join(ea, eb, ATTRIBUTES)
        return sorted(p.where((F.col("id_a") != DECOY_ID) & (F.col("id_b") != DECOY_ID)).collect())

    assert real_pairs(0) == real_pairs(100)


def test_swapping_registers_swaps_pairs(spark):
    a, b = load_table(spark, SMALL, "register_a"), load_table(spark, SMALL, "register_b")
    ab = sorted((r["id_a"], r["id_b"]) for r in link_registers(a, b).collect())
    ba = sorted((r["id_b"], r["id_a"]) for r in link_registers(b, a).collect())
    assert ab == ba


def test_resolved_rows_hold_no_decoy(spark):
    from veilink.plans.resolve import run_resolve_matches

    out = run_resolve_matches(spark, SMALL, os.path.join(spark.conf.get("veilink.storage.root"), "prop"))
    assert out.where(F.col("NCID") == DECOY_ID).count() == 0


def test_repeat_rows_matches_counts(spark):
    """Copies come out exactly as counted, across chunk boundaries; 0 and null give none."""
    from veilink.operators.repeats import REPEAT_CHUNK, repeat_rows

    counts = [0, 1, 5, REPEAT_CHUNK, REPEAT_CHUNK + 1, 2 * REPEAT_CHUNK + 1, None]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "k int, times bigint")
    got = {r["k"]: r["n"] for r in repeat_rows(df, "times").groupBy("k").count().withColumnRenamed("count", "n").collect()}
    assert got == {i: c for i, c in enumerate(counts) if c}
    assert repeat_rows(df, "times").columns == ["k"]
