"""Physical plans: no Python on the hot path, no all-pairs products, pruned scans."""

from __future__ import annotations

import pytest

from tests.conftest import SMALL
from veilink.plans import encode, exposure, link, profiles, quality, sizing
from veilink.sources.tables import load_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "run",
    [
        encode.run_encode_attributes,
        encode.run_inject_decoys,
        link.run_link_join,
        link.run_link_registers,
        quality.run_linkage_metrics,
        quality.run_attribute_subset_metrics,
        quality.run_match_threshold_selection,
        quality.run_partial_agreement_link,
        quality.run_missed_true_matches,
        profiles.run_column_profile,
        profiles.run_duplicate_id_report,
        exposure.run_digest_reversal_audit,
        exposure.run_digest_frequency_top,
        sizing.run_exact_pair_count,
        sizing.run_link_fanout_by_key,
    ],
)
def test_no_python_and_no_pair_products(spark, run):
    text = plan_text(run(spark, SMALL))
    for name in FORBIDDEN:
        assert name not in text, name


def test_link_scan_reads_only_needed_columns(spark):
    text = plan_text(link.run_link_join(spark, SMALL))
    assert "_c0" not in text.split("ReadSchema")[1].split("\n")[0]


def test_filters_reach_the_scan(spark):
    df = link.run_drop_decoys(spark, SMALL)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(NCID), Not(EqualTo(NCID,Fake Index))]" in text


def test_register_scan_prunes_columns(spark):
    df = profiles.city_skew(load_table(spark, SMALL, "register_a"))
    text = plan_text(df)
    assert "ReadSchema: struct<res_city_desc:string>" in text


def test_metrics_of_a_whole_round_read_no_register_again(spark, tmp_path):
    """Sizes and shared IDs are known from the one reading before the encode runs."""
    text = plan_text(quality.run_three_party_linkage(spark, SMALL, str(tmp_path)))
    assert "Scan csv" in text and "register_" not in text


def test_subset_study_holds_the_keys_of_one_subset_at_a_time(spark):
    """Rows are not multiplied by the subsets before they are counted; only the row of true positives is unfolded."""
    text = plan_text(quality.run_attribute_subset_metrics(spark, SMALL))
    assert text.count("Generate inline") == 1


def test_stream_dedupe_stays_in_the_jvm(spark):
    """The dedupe is a JVM stateful aggregation, partially aggregated before its shuffle."""
    import tempfile

    from veilink.streaming import feed as S

    stream = S.dedupe_feed(S.feed_stream(spark, SMALL, "register_feed.parquet"))
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", tempfile.mkdtemp(prefix="veilink-plan-"))
        .foreachBatch(lambda df, _: df.write.format("noop").mode("overwrite").save())
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    text = query._jsq.explainInternal(False)
    assert "StateStoreSave" in text and "partial_min_by" in text
    for name in ("Python", "Pandas", "Arrow"):
        assert name not in text, name
