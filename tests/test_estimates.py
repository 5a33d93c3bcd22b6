"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import pytest

from tests.conftest import MEDIUM, SMALL, duck_views
from veilink.plans import exposure, sizing


def _exact(con, sql):
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("folder", [SMALL, MEDIUM], ids=["sf0.001", "sf0.01"])
def test_distinct_digests_within_five_percent(spark, folder):
    con = duck_views(folder)
    want = {(s, a): v for s, a, v in _exact(con, exposure.APPROX_DISTINCT_DIGESTS_SQL)}
    got = {(r["source"], r["attribute"]): r["distinct_estimate"] for r in exposure.run_approx_distinct_digests(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


@pytest.mark.parametrize("folder", [SMALL, MEDIUM], ids=["sf0.001", "sf0.01"])
def test_pair_estimates_within_ten_percent(spark, folder):
    con = duck_views(folder)
    want = {k: v for k, v in _exact(con, sizing.APPROX_PAIR_COUNT_SQL)}
    got = {r["key_set"]: r["pairs_estimate"] for r in sizing.run_approx_pair_count(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] == 0) if v == 0 else abs(got[k] - v) <= 0.1 * v, (k, got[k], v)


@pytest.mark.parametrize("folder", [SMALL, MEDIUM], ids=["sf0.001", "sf0.01"])
def test_shared_ids_within_five_percent(spark, folder):
    want = _exact(duck_views(folder), sizing.APPROX_SHARED_IDS_SQL)[0]
    got = sizing.run_approx_shared_ids(spark, folder).first()
    for g, w in zip(got, want):
        assert abs(g - w) <= 0.05 * w


def test_shared_ids_sampling_estimate(spark):
    """With a forced small sample the estimate still lands near the truth."""
    from veilink.sources.tables import load_table

    a, b = load_table(spark, MEDIUM, "received_a"), load_table(spark, MEDIUM, "received_b")
    want = _exact(duck_views(MEDIUM), sizing.APPROX_SHARED_IDS_SQL)[0][2]
    got = sizing.approx_shared_ids(a, b).first()["shared_estimate"]
    assert abs(got - want) <= 0.15 * want


@pytest.mark.parametrize("folder", [SMALL, MEDIUM], ids=["sf0.001", "sf0.01"])
def test_block_quantiles_within_rank_error(spark, folder):
    sizes = sorted(
        r[0] for r in duck_views(folder).sql(
            "SELECT count(*) FROM received_a WHERE last_name IS NOT NULL GROUP BY last_name"
        ).fetchall()
    )
    blocks = len(sizes)
    rows = sizing.run_approx_block_size_quantiles(spark, folder).collect()
    assert sorted(r["q"] for r in rows) == list(sizing.QUANTILES)
    for r in rows:
        assert r["max_size"] == sizes[-1]
        lo = max(0, int(r["q"] * blocks - 0.01 * blocks) - 1)
        hi = min(blocks - 1, int(r["q"] * blocks + 0.01 * blocks) + 1)
        assert sizes[lo] <= r["block_size"] <= sizes[hi], (r, sizes[lo], sizes[hi])
