"""Pattern counts against brute force, and the EM fit on a known mixture."""

from __future__ import annotations

import random

from tests.conftest import SMALL, duck_views
from tests.test_plans import plan_text
from veilink import ATTRIBUTES
from veilink.functions.sql_text import phonetic_sql
from veilink.operators.patterns import exact_pattern_counts, subset_pair_counts
from veilink.plans.link import register_codes
from veilink.plans.weights import fit_weights, run_probabilistic_match_weights
from veilink.sources.tables import load_table


def test_pattern_counts_match_listed_pairs(spark):
    compare = [a for a in ATTRIBUTES if a != "last_name"]
    a = register_codes(load_table(spark, SMALL, "register_a"))
    b = register_codes(load_table(spark, SMALL, "register_b"))
    counts = {r["mask"]: r["N"] for r in subset_pair_counts(a, b, ["last_name"], compare).collect()}
    got = {k: v for k, v in exact_pattern_counts(counts, len(compare)).items() if v}
    codes = ", ".join(f"{phonetic_sql(c)} AS {c}" for c in ATTRIBUTES)
    keep = " AND ".join(f"{c} IS NOT NULL" for c in ("NCID", *ATTRIBUTES))
    mask = " + ".join(f"CAST(a.{c} = b.{c} AS INTEGER) * {1 << i}" for i, c in enumerate(compare))
    sql = (
        f"SELECT {mask} AS mask, count(*) FROM (SELECT {codes} FROM register_a WHERE {keep}) a "
        f"JOIN (SELECT {codes} FROM register_b WHERE {keep}) b ON a.last_name = b.last_name GROUP BY 1"
    )
    want = dict(duck_views(SMALL).sql(sql).fetchall())
    assert got == want


def test_em_recovers_a_planted_mixture():
    rng = random.Random(3)
    m_true, u_true, p_true = [0.95, 0.9, 0.85], [0.1, 0.2, 0.05], 0.2
    patterns: dict[int, int] = {}
    for _ in range(40000):
        match = rng.random() < p_true
        s = 0
        for i in range(3):
            if rng.random() < (m_true[i] if match else u_true[i]):
                s |= 1 << i
        patterns[s] = patterns.get(s, 0) + 1
    m, u, p, _ = fit_weights(patterns, 3)
    assert abs(p - p_true) < 0.03
    for i in range(3):
        assert abs(m[i] - m_true[i]) < 0.05 and abs(u[i] - u_true[i]) < 0.05


def test_weights_favour_agreement(spark):
    rows = run_probabilistic_match_weights(spark, SMALL).collect()
    assert sorted(r["attribute"] for r in rows) == sorted(ATTRIBUTES)
    for r in rows:
        assert 0 < r["u_probability"] < r["m_probability"] < 1
        assert r["agreement_weight"] > 0 > r["disagreement_weight"]


def test_rows_move_before_they_are_counted_under_every_mask(spark):
    # Codes made up for this test.
    rng = random.Random(4)
    names = ["last_name", "first_name", "midl_name", "street_name"]
    a, b = ([tuple(rng.choice(["", "A100", "B200", "É300"]) for _ in names) for _ in range(n)] for n in (50, 70))
    counts = subset_pair_counts(*(spark.createDataFrame(rows, names) for rows in (a, b)), names[:1], names[1:])
    want = {m: sum(x[0] == y[0] and all(x[i + 1] == y[i + 1] for i in range(3) if m >> i & 1) for x in a for y in b) for m in range(8)}
    assert {r["mask"]: r["N"] for r in counts.collect()} == {m: n for m, n in want.items() if n}
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Join" not in plan


def test_all_compared_columns_are_counted_after_one_move(spark):
    # Codes made up for this test; one row comes very often on both sides.
    names = ["last_name", "first_name", "midl_name", "street_name"]
    a = [("A100", "B200", "", "C300")] * 500 + [("A100", "B200", "", "D400"), ("", "", "", "")]
    b = [("A100", "B200", "", "C300")] * 300 + [("A100", "E500", "", "D400"), ("F600", "", "", "")]
    counts = subset_pair_counts(*(spark.createDataFrame(rows, names) for rows in (a, b)), names[:1], names[1:])
    assert plan_text(counts).count("REPARTITION_BY_NUM") == 1
    want = {m: sum(x[0] == y[0] and all(x[i + 1] == y[i + 1] for i in range(3) if m >> i & 1) for x in a for y in b) for m in range(8)}
    assert {r["mask"]: r["N"] for r in counts.collect()} == {m: n for m, n in want.items() if n}
