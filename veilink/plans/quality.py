"""Linkage quality where both owners use the same IDs for the same people.

Shared IDs give the truth, so these jobs are evaluation tools: precision and
recall of a link, what each attribute contributes, which people are missed,
which pairs are false, how many pairs decoys add.  Counts of pairs are sums
of m*n over per-key aggregates of the two sides; no job lists pairs unless
the pairs are its result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilink import ATTRIBUTES, DECOY_ID, ID_COLUMN
from veilink.operators.cleaning import check_columns, is_complete
from veilink.operators.components import connected_components
from veilink.operators.encoding import phonetic_encode
from veilink.operators.decoys import decoy_budget, generate_decoys
from veilink.operators.linking import digests_key, key_counts, pair_count
from veilink.operators.metrics import linkage_metrics, ratio
from veilink.operators.patterns import subset_pair_counts
from veilink.operators.repeats import repeat_rows
from veilink.functions import code_tuple_key
from veilink.functions.sql_text import phonetic_sql
from veilink.plans.encode import (
    DEFAULT_NOISE,
    SEED_A,
    SEED_B,
    coded_rows,
    encode_dataset,
    encoded_table_sql,
    read_encoded,
    write_encoded,
)
from veilink.plans.link import (
    DEFAULT_PROJECT,
    LINK_JOIN_SQL,
    link_datasets,
    read_link_results,
    register_codes,
    store_link_results,
)
from veilink.plans.resolve import resolve_matches, store_resolved
from veilink.sources.storage import shared_root, stored
from veilink.sources.tables import as_text, load_table

SWEEP_LEVELS = (0, 10, 20, 50, 100)


def _registers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return as_text(load_table(spark, folder, "register_a")), as_text(load_table(spark, folder, "register_b"))


def raw_shared_ids(a: DataFrame, b: DataFrame, id_col: str = ID_COLUMN, attributes: Sequence[str] | None = None) -> DataFrame:
    """One row ``true``: distinct non-null IDs present in both raw registers.

    With ``attributes``, the same reading also gives the rows of each register
    (``rows_a``, ``rows_b``) and how many of them an encode run keeps
    (``complete_a``, ``complete_b``).
    """

    def side(df: DataFrame, party: str) -> DataFrame:
        df = as_text(df, [id_col])
        complete = is_complete(df, [id_col, *check_columns(df, id_col, attributes)]) if attributes is not None else F.lit(True)
        own = {f"rows_{party}": F.lit(1), f"complete_{party}": complete.cast("int")}
        return df.select(id_col, *(own.get(c, F.lit(0)).alias(c) for c in counts))

    counts = ["rows_a", "rows_b", "complete_a", "complete_b"]
    per_id = side(a, "a").unionByName(side(b, "b")).groupBy(id_col).agg(*(F.sum(c).alias(c) for c in counts))
    true = F.count_if(F.col(id_col).isNotNull() & (F.col("rows_a") > 0) & (F.col("rows_b") > 0)).alias("true")
    return per_id.agg(true, *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (counts if attributes is not None else [])))


# ---------------------------------------------------------------- metrics


def run_linkage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    a, b = load_table(spark, folder, "received_a"), load_table(spark, folder, "received_b")
    return linkage_metrics(a, b, ATTRIBUTES, ID_COLUMN)


def three_party_linkage(
    reg_a: DataFrame,
    reg_b: DataFrame,
    root: str,
    project: str = DEFAULT_PROJECT,
    noise: int = DEFAULT_NOISE,
    seeds: tuple[str, str] = (SEED_A, SEED_B),
    attributes: Sequence[str] = ATTRIBUTES,
    id_col: str = ID_COLUMN,
) -> DataFrame:
    """The whole linkage protocol, with every hand-over stored: returns the metrics row.

    Both owners encode with decoys and write to their own locations; the third
    party reads both, links them and stores the decoy-free pairs under the
    project; each owner resolves its own rows.  Quality counts every pair of
    the encoded tables, decoys included, and never lists them.  All that is
    counted in the raw registers comes from one reading of them.
    """
    spark = reg_a.sparkSession
    raw = raw_shared_ids(reg_a, reg_b, id_col, attributes).first()
    for party, reg, seed, complete in (("A", reg_a, seeds[0], raw["complete_a"]), ("B", reg_b, seeds[1], raw["complete_b"])):
        write_encoded(encode_dataset(reg, id_col, list(attributes), noise, seed, complete=complete), root, party)
    enc_a, enc_b = read_encoded(spark, root, "A"), read_encoded(spark, root, "B")
    pairs = link_datasets(enc_a, enc_b, id_col, attributes)
    store_link_results(pairs, root, project, id_col)
    # Each owner resolves against the stored pairs, as it would in practice.
    stored = read_link_results(spark, root, project)
    for party, enc in (("A", enc_a), ("B", enc_b)):
        store_resolved(resolve_matches(enc, stored, party, id_col), root, project, party)
    return linkage_metrics(
        enc_a,
        enc_b,
        attributes,
        id_col,
        size=raw["rows_a"],
        true_ids=raw["true"],
        noise=noise,
    )


def run_three_party_linkage(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    a, b = _registers(spark, folder)
    return three_party_linkage(a, b, root or shared_root(spark))


def noise_sweep(
    reg_a: DataFrame,
    reg_b: DataFrame,
    levels: Sequence[int] = SWEEP_LEVELS,
    seeds: tuple[str, str] = (SEED_A, SEED_B),
    attributes: Sequence[str] = ATTRIBUTES,
    id_col: str = ID_COLUMN,
) -> DataFrame:
    """Metrics of the full protocol for several noise levels, in one pass.

    Decoys for a smaller level are a prefix of those for a larger one, so the
    decoys of the largest level are generated once and each is tagged with the
    first level that includes it.  Both sides are reduced to (codes, tag) ->
    rows, joined once, and each level sums the products whose tags it includes.
    True positives do not depend on noise.  Code equality is digest equality.
    """
    spark = reg_a.sparkSession
    levels = sorted(levels)
    sides = []
    for reg, seed in ((reg_a, seeds[0]), (reg_b, seeds[1])):
        real = coded_rows(reg, id_col, attributes)
        clean = real.count()
        budgets = [decoy_budget(clean, lv) for lv in levels]
        decoys = generate_decoys(spark, budgets[-1], seed, attributes, id_col, with_index=True)
        tag = F.lit(len(levels))
        for k in reversed(range(len(levels))):
            tag = F.when(F.col("i") < budgets[k], F.lit(k)).otherwise(tag)
        tagged = real.select(*attributes, F.lit(0).alias("tag")).unionByName(decoys.select(*attributes, tag.alias("tag")))
        sides.append((real, key_counts(tagged, attributes, ["tag"], "n")))
    (real_a, ka), (real_b, kb) = sides
    by_tags = (
        ka.withColumnRenamed("tag", "ta").withColumnRenamed("n", "m")
        .join(kb.withColumnRenamed("tag", "tb"), list(attributes))
        .groupBy("ta", "tb")
        .agg(F.sum(F.col("m") * F.col("n")).alias("pairs"))
    )
    lv = F.array(*[F.lit(k) for k in range(len(levels))])
    per_level = (
        by_tags.select(F.explode(F.filter(lv, lambda k: k >= F.greatest("ta", "tb"))).alias("k"), "pairs")
        .groupBy("k")
        .agg(F.sum("pairs").alias("total_matches"))
    )
    level_table = spark.createDataFrame([(k, int(v)) for k, v in enumerate(levels)], "k int, noise bigint")
    tp = pair_count(real_a.where(F.col(id_col) != F.lit(DECOY_ID)), real_b, attributes, by_a=[id_col]).agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).alias("TP")
    )
    # One row per noise level: a fixed, tiny broadcast; the totals are scalar subqueries.
    out = F.broadcast(level_table).join(per_level, "k", "left").select(
        "noise",
        "total_matches",
        reg_a.agg(F.count(F.lit(1))).scalar().alias("size"),
        tp.scalar().alias("TP"),
        raw_shared_ids(reg_a, reg_b, id_col).scalar().alias("true"),
    )
    total = F.coalesce(F.col("total_matches"), F.lit(0))
    return out.select(
        "noise",
        F.col("size").cast("bigint").alias("size"),
        total.cast("bigint").alias("total_matches"),
        F.col("TP").cast("bigint").alias("TP"),
        (total - F.col("TP")).cast("bigint").alias("FP"),
        ratio(F.col("TP"), total).alias("precision"),
        ratio(F.col("TP"), F.col("true")).alias("recall"),
        F.lit(None).cast("double").alias("prediction"),
    )


def run_noise_sweep_metrics(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _registers(spark, folder)
    return noise_sweep(a, b)


def decoy_pair_share(
    reg_a: DataFrame,
    reg_b: DataFrame,
    key: str = "last_name",
    noise: int = DEFAULT_NOISE,
    seeds: tuple[str, str] = (SEED_A, SEED_B),
    attributes: Sequence[str] = ATTRIBUTES,
    id_col: str = ID_COLUMN,
) -> DataFrame:
    """Pairs on one attribute alone, split by whether decoys take part.

    Also the six-attribute pairs with a decoy.  Counted from (key, is decoy)
    aggregates of the two encoded tables.
    """
    enc = [
        encode_dataset(r, id_col, list(attributes), noise, s, mixed=False).select(key, digests_key(attributes).alias("all"), (F.col(id_col) == F.lit(DECOY_ID)).alias("d"))
        for r, s in ((reg_a, seeds[0]), (reg_b, seeds[1]))
    ]

    def split(keys: Sequence[str]) -> DataFrame:
        ka = key_counts(enc[0], keys, ["d"], "m").withColumnRenamed("d", "da")
        kb = key_counts(enc[1], keys, ["d"], "n").withColumnRenamed("d", "db")
        return ka.join(kb, list(keys)).select("da", "db", (F.col("m") * F.col("n")).alias("p"))

    one = split([key]).agg(
        F.coalesce(F.sum("p"), F.lit(0)).alias("pairs"),
        F.coalesce(F.sum(F.when(F.col("da") | F.col("db"), F.col("p"))), F.lit(0)).alias("with_decoy"),
        F.coalesce(F.sum(F.when(F.col("da") & F.col("db"), F.col("p"))), F.lit(0)).alias("decoy_decoy"),
    )
    six = split(["all"]).agg(
        F.coalesce(F.sum(F.when(F.col("da") | F.col("db"), F.col("p"))), F.lit(0)).alias("six_attribute_pairs_with_decoy")
    )
    return one.select("*", six.scalar().alias("six_attribute_pairs_with_decoy")).select(
        F.col("pairs").cast("bigint"),
        F.col("with_decoy").cast("bigint"),
        F.col("decoy_decoy").cast("bigint"),
        (F.col("pairs") - F.col("with_decoy")).cast("bigint").alias("real_real"),
        F.col("six_attribute_pairs_with_decoy").cast("bigint"),
    )


def run_decoy_pair_share(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _registers(spark, folder)
    return decoy_pair_share(a, b)


# ---------------------------------------------------------------- attribute studies


def subsets_of_interest(attributes: Sequence[str] = ATTRIBUTES) -> list[tuple[str, ...]]:
    """All attributes, each leave-one-out set, and each attribute alone."""
    attrs = tuple(attributes)
    out = [attrs]
    out += [tuple(a for a in attrs if a != left) for left in attrs]
    out += [(a,) for a in attrs]
    return out


def _code_counts(a: DataFrame, b: DataFrame, attributes: Sequence[str], id_col: str) -> DataFrame:
    """(codes..., m, n): rows of ``a`` and of ``b`` with an ID, per combination of codes; a code can be null."""
    sides = [df.where(F.col(id_col).isNotNull()).select(*attributes, F.lit(m).alias("m"), F.lit(1 - m).alias("n")) for df, m in ((a, 1), (b, 0))]
    return sides[0].unionByName(sides[1]).groupBy(*attributes).agg(F.sum("m").alias("m"), F.sum("n").alias("n"))


def _subset_keys(rows: DataFrame, subset: Sequence[str]) -> DataFrame:
    """(key, m, n): ``rows`` counted by their codes of ``subset``; the key is null where one of these is."""
    return rows.select(code_tuple_key(list(subset)).alias("key"), "m", "n").groupBy("key").agg(F.sum("m").alias("m"), F.sum("n").alias("n"))


def _same_person(a: DataFrame, b: DataFrame, keys: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """Distinct rows of both sides that are equal on ``keys`` (the ID among them), as ``a`` and ``b``, with ``pairs``."""
    left, right = (df.groupBy(*dict.fromkeys([*keys, *attributes])).agg(F.count(F.lit(1)).alias("n")).alias(name) for df, name in ((a, "a"), (b, "b")))
    return left.join(right, list(keys)).withColumn("pairs", F.col("a.n") * F.col("b.n"))


def subset_metrics(
    reg_a: DataFrame, reg_b: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN
) -> DataFrame:
    """Precision and recall of links on each subset of interest of the attributes.

    Equal rows of both registers are first made one.  The subsets are then
    counted one by one: most have almost a key for each row, and no task
    should hold the keys of several.  True positives come from rows with the
    same ID, joined once and compared on every subset.
    """
    subsets = subsets_of_interest(attributes)
    spark = reg_a.sparkSession
    coded = [phonetic_encode(as_text(r).select(id_col, *attributes), attributes) for r in (reg_a, reg_b)]
    rows = stored(_code_counts(*coded, attributes, id_col), "codes")
    products = F.sum(F.when(F.col("key").isNotNull(), F.col("m") * F.col("n"))).alias("pairs")
    pairs = reduce(DataFrame.unionByName, (_subset_keys(rows, s).agg(products).select(F.lit("+".join(s)).alias("subset"), "pairs") for s in subsets))
    agree = [reduce(and_, (F.col(f"a.{c}") == F.col(f"b.{c}") for c in s)) for s in subsets]
    sums = _same_person(*coded, [id_col], attributes).agg(*(F.sum(F.when(ok, F.col("pairs"))).alias(f"n{i}") for i, ok in enumerate(agree)))
    tp = sums.select(F.inline(F.array(*(F.struct(F.lit("+".join(s)).alias("subset"), F.col(f"n{i}").alias("TP")) for i, s in enumerate(subsets)))))
    names = spark.createDataFrame([("+".join(s), len(s)) for s in subsets], "subset string, n_attributes int")
    true = raw_shared_ids(reg_a, reg_b, id_col)
    out = F.broadcast(names).join(pairs, "subset", "left").join(tp, "subset", "left").select("*", true.scalar().alias("true"))
    p, t = F.coalesce(F.col("pairs"), F.lit(0)), F.coalesce(F.col("TP"), F.lit(0))
    return out.select(
        "subset", "n_attributes", p.cast("bigint").alias("pairs"), t.cast("bigint").alias("TP"),
        ratio(t, p).alias("precision"), ratio(t, F.col("true")).alias("recall"),
    )


def run_attribute_subset_metrics(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _registers(spark, folder)
    return subset_metrics(a, b)


def _id_key_counts(reg: DataFrame, attributes: Sequence[str], id_col: str) -> DataFrame:
    """(codes..., ID) -> rows over complete rows of a clear register."""
    return key_counts(register_codes(reg, attributes, id_col), attributes, [id_col], "n")


def city_precision(
    reg_a: DataFrame, reg_b: DataFrame, city: str = "res_city_desc", attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN
) -> DataFrame:
    """Per city code: pairs of the six-attribute link, true pairs, precision."""
    ka, kb = _id_key_counts(reg_a, attributes, id_col), _id_key_counts(reg_b, attributes, id_col)
    pa = ka.groupBy(*attributes).agg(F.sum("n").alias("m"))
    pb = kb.groupBy(*attributes).agg(F.sum("n").alias("n"))
    pairs = pa.join(pb, list(attributes)).groupBy(F.col(city).alias("city_code")).agg(F.sum(F.col("m") * F.col("n")).alias("pairs"))
    tp = (
        ka.withColumnRenamed("n", "m").join(kb, [*attributes, id_col])
        .groupBy(F.col(city).alias("city_code")).agg(F.sum(F.col("m") * F.col("n")).alias("TP"))
    )
    t = F.coalesce(F.col("TP"), F.lit(0))
    return pairs.join(tp, "city_code", "left").select(
        "city_code", F.col("pairs").cast("bigint"), t.cast("bigint").alias("TP"), ratio(t, F.col("pairs")).alias("precision")
    )


def run_city_precision(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _registers(spark, folder)
    return city_precision(a, b)


def id_pair_counts(reg_a: DataFrame, reg_b: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """(id_a, id_b, pairs): distinct ID pairs of the six-attribute link with their row pairs."""
    ka = _id_key_counts(reg_a, attributes, id_col).withColumnRenamed(id_col, "id_a").withColumnRenamed("n", "m")
    kb = _id_key_counts(reg_b, attributes, id_col).withColumnRenamed(id_col, "id_b")
    return ka.join(kb, list(attributes)).groupBy("id_a", "id_b").agg(F.sum(F.col("m") * F.col("n")).alias("pairs"))


def false_positive_pairs(reg_a: DataFrame, reg_b: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    return id_pair_counts(reg_a, reg_b, attributes, id_col).where(F.col("id_a") != F.col("id_b"))


def run_false_positive_pairs(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _registers(spark, folder)
    return false_positive_pairs(a, b)


def _partner_range(own: DataFrame, other: DataFrame, attributes: Sequence[str], id_col: str) -> DataFrame:
    """(own, lowest, highest): the smallest and largest ID that each ID of ``own`` is linked to.

    Partners are reduced to two per key before the join, so no pair is listed.
    """
    ends = other.groupBy(*attributes).agg(F.min(id_col).alias("low"), F.max(id_col).alias("high"))
    linked = own.select(id_col, *attributes).distinct().join(ends, list(attributes))
    return linked.groupBy(F.col(id_col).alias("own")).agg(F.min("low").alias("lowest"), F.max("high").alias("highest"))


def unique_pairs(reg_a: DataFrame, reg_b: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """ID pairs where neither person is linked to anyone else: each one's smallest and largest partner are the other."""
    a, b = register_codes(reg_a, attributes, id_col), register_codes(reg_b, attributes, id_col)
    lone_a = _partner_range(a, b, attributes, id_col).where("lowest = highest").select(F.col("own").alias("id_a"), F.col("lowest").alias("id_b"))
    lone_b = _partner_range(b, a, attributes, id_col).where("lowest = highest").select(F.col("lowest").alias("id_a"), F.col("own").alias("id_b"))
    return lone_a.join(lone_b, ["id_a", "id_b"])


def run_unique_pairs(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _registers(spark, folder)
    return unique_pairs(a, b)


def _long_codes(reg: DataFrame, attributes: Sequence[str], id_col: str) -> DataFrame:
    """Complete rows as (ID, attribute, code), one row per attribute."""
    codes = register_codes(reg, attributes, id_col)
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("code")) for a in attributes])
    return codes.select(id_col, F.inline(pairs))


def missed_true_matches(reg_a: DataFrame, reg_b: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """People in both registers whom the six-attribute link never pairs.

    Works on distinct (ID, codes) and (ID, attribute, code) sets, so a person
    with many rows is compared by set joins, never by listing row pairs.
    """
    ids_both = reg_a.select(id_col).where(F.col(id_col).isNotNull()).distinct().join(
        reg_b.select(id_col).distinct(), id_col
    )
    ca = register_codes(reg_a, attributes, id_col).distinct()
    cb = register_codes(reg_b, attributes, id_col).distinct()
    matched = ca.join(cb, [id_col, *attributes], "left_semi").select(id_col).distinct()
    complete_a, complete_b = ca.select(id_col).distinct(), cb.select(id_col).distinct()
    shared = (
        _long_codes(reg_a, attributes, id_col).distinct()
        .join(_long_codes(reg_b, attributes, id_col).distinct(), [id_col, "attribute", "code"], "left_semi")
        .select(id_col, "attribute").distinct()
        .groupBy(id_col).agg(F.collect_set("attribute").alias("agree"))
    )
    missed = (
        ids_both.join(matched, id_col, "left_anti")
        .join(complete_a.withColumn("has_a", F.lit(True)), id_col, "left")
        .join(complete_b.withColumn("has_b", F.lit(True)), id_col, "left")
        .join(shared, id_col, "left")
    )
    incomplete = F.col("has_a").isNull() | F.col("has_b").isNull()
    names = F.array(*[F.lit(a) for a in attributes])
    agree = F.coalesce(F.col("agree"), F.array().cast("array<string>"))
    differing = F.when(incomplete, F.array().cast("array<string>")).otherwise(
        F.filter(names, lambda a: ~F.array_contains(agree, a))
    )
    return missed.select(id_col, incomplete.alias("incomplete"), differing.alias("differing"))


def run_missed_true_matches(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _registers(spark, folder)
    return missed_true_matches(a, b)


def attribute_agreement(reg_a: DataFrame, reg_b: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """For true row pairs (same ID, both rows complete): how often each code agrees."""
    ca = register_codes(reg_a, attributes, id_col)
    cb = register_codes(reg_b, attributes, id_col)
    pairs = key_counts(ca, [id_col], (), "m").join(key_counts(cb, [id_col], (), "n"), id_col).agg(
        F.coalesce(F.sum(F.col("m") * F.col("n")), F.lit(0)).alias("pairs")
    )
    la = _long_codes(reg_a, attributes, id_col).groupBy(id_col, "attribute", "code").agg(F.count(F.lit(1)).alias("m"))
    lb = _long_codes(reg_b, attributes, id_col).groupBy(id_col, "attribute", "code").agg(F.count(F.lit(1)).alias("n"))
    agree = la.join(lb, [id_col, "attribute", "code"]).groupBy("attribute").agg(F.sum(F.col("m") * F.col("n")).alias("agree"))
    names = reg_a.sparkSession.createDataFrame([(a,) for a in attributes], "attribute string")
    g = F.coalesce(F.col("agree"), F.lit(0))
    return (
        F.broadcast(names).join(agree, "attribute", "left").select("*", pairs.scalar().alias("pairs"))
        .select("attribute", F.col("pairs").cast("bigint"), g.cast("bigint").alias("agree"), ratio(g, F.col("pairs")).alias("rate"))
    )


def run_attribute_agreement_rates(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _registers(spark, folder)
    return attribute_agreement(a, b)


def _at_least_coefficients(k: int, t: int) -> int:
    """Inclusion-exclusion weight of a k-subset count in 'at least t agree'."""
    return sum(math.comb(k, j) * (-1) ** (k - j) for j in range(t, k + 1))


def threshold_selection(
    reg_a: DataFrame,
    reg_b: DataFrame,
    block: Sequence[str] = ("last_name", "first_name"),
    extra: Sequence[str] = ("midl_name", "street_name", "res_city_desc", "birth_age"),
    id_col: str = ID_COLUMN,
) -> DataFrame:
    """Choose how many extra agreeing attributes a name match needs.

    Candidates are row pairs equal on the block attributes.  For every subset
    T of the extra attributes, N(T) = pairs also equal on T is counted from
    the values of (block, T).  Inclusion-exclusion turns
    those 2^|extra| counts into 'score >= t' counts, so no candidate pair is
    ever listed, however common a name is.  For true positives, rows with the
    same ID are joined and their agreeing attributes counted directly.
    """
    attrs = [*block, *extra]
    subsets = [tuple(x for i, x in enumerate(extra) if mask >> i & 1) for mask in range(1 << len(extra))]
    ca = register_codes(reg_a, attrs, id_col)
    cb = register_codes(reg_b, attrs, id_col)

    n_all = subset_pair_counts(ca, cb, block, extra).withColumnRenamed("mask", "s")
    agreeing = reduce(add, ((F.col(f"a.{x}") == F.col(f"b.{x}")).cast("int") for x in extra))
    scores = _same_person(ca, cb, [id_col, *block], attrs).groupBy(agreeing.alias("score")).agg(F.sum("pairs").alias("pairs"))
    n_tp = scores.select(F.explode(F.sequence(F.lit(0), "score")).alias("t"), "pairs").groupBy("t").agg(F.sum("pairs").alias("TP"))
    spark = reg_a.sparkSession
    top = len(extra)
    coef_rows = [
        (i, t, _at_least_coefficients(len(s), t)) for i, s in enumerate(subsets) for t in range(top + 1)
    ]
    coefs = spark.createDataFrame(coef_rows, "s int, t int, c long")
    counts = (
        F.broadcast(coefs).join(n_all, "s", "left")
        .groupBy("t")
        .agg(F.sum(F.col("c") * F.coalesce(F.col("N"), F.lit(0))).alias("predicted"))
        .join(n_tp, "t", "left")
        .withColumn("TP", F.coalesce("TP", F.lit(0)))
    )
    true = raw_shared_ids(reg_a, reg_b, id_col)
    p = ratio(F.col("TP"), F.col("predicted"))
    r = ratio(F.col("TP"), F.col("true"))
    scored = counts.select("*", true.scalar().alias("true")).select(
        F.col("t").cast("int"), F.col("predicted").cast("bigint"), F.col("TP").cast("bigint"), p.alias("precision"), r.alias("recall")
    ).withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    # At most five rows: one small window picks the best threshold.
    best = F.max_by(F.col("t"), F.struct(F.coalesce(F.col("f1"), F.lit(-1.0)), F.col("t"))).over(Window.partitionBy())
    return scored.withColumn("chosen", F.col("t") == best)


def run_match_threshold_selection(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _registers(spark, folder)
    return threshold_selection(a, b)


def partial_agreement_link(reg_a: DataFrame, reg_b: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """Row pairs agreeing on at least all but one attribute, each pair once.

    Each row is offered under seven keys: all codes, and each set that leaves
    one attribute out (carrying that attribute's code).  A pair joins on the
    full key when all agree, and on a leave-one-out key only when the left-out
    codes differ, so every pair appears exactly once.  Rows are reduced to
    (codes, ID) -> rows before they get their keys, and repeats are restored
    after the join.
    """
    attrs = list(attributes)

    def expand(df: DataFrame) -> DataFrame:
        variants = [F.struct(F.lit(None).cast("string").alias("dis"), code_tuple_key(attrs).alias("key"), F.lit(None).cast("string").alias("v"))]
        for a in attrs:
            variants.append(F.struct(F.lit(a).alias("dis"), code_tuple_key([c for c in attrs if c != a]).alias("key"), F.col(a).alias("v")))
        reduced = df.groupBy(id_col, *attrs).agg(F.count(F.lit(1)).alias("n"))
        return reduced.select(id_col, F.inline(F.array(*variants)), "n")

    ea = expand(register_codes(reg_a, attrs, id_col)).select(
        F.col("dis"), "key", F.col("v").alias("va"), F.col(id_col).alias("id_a"), F.col("n").alias("m")
    )
    eb = expand(register_codes(reg_b, attrs, id_col)).select(
        F.col("dis").alias("dis_b"), F.col("key").alias("key_b"), F.col("v").alias("vb"), F.col(id_col).alias("id_b"), "n"
    )
    cond = ea["dis"].eqNullSafe(eb["dis_b"]) & (ea["key"] == eb["key_b"]) & (ea["dis"].isNull() | (ea["va"] != eb["vb"]))
    j = ea.join(eb, cond)
    return j.select(
        "id_a",
        "id_b",
        F.when(F.col("dis").isNull(), F.lit(len(attrs))).otherwise(F.lit(len(attrs) - 1)).cast("int").alias("agreements"),
        F.col("dis").alias("disagreeing"),
        (F.col("m") * F.col("n")).alias("_times"),
    ).transform(lambda df: repeat_rows(df, "_times"))


def run_partial_agreement_link(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _registers(spark, folder)
    return partial_agreement_link(a, b)


def id_overlap(reg_a: DataFrame, reg_b: DataFrame, id_col: str = ID_COLUMN) -> DataFrame:
    """ID counts of two raw registers: each, both, only one, rows, repeated IDs."""
    ca = reg_a.groupBy(id_col).agg(F.count(F.lit(1)).alias("ra")).withColumnRenamed(id_col, "ia")
    cb = reg_b.groupBy(id_col).agg(F.count(F.lit(1)).alias("rb")).withColumnRenamed(id_col, "ib")
    j = ca.join(cb, ca["ia"] == cb["ib"], "full_outer")
    has_a, has_b = F.col("ia").isNotNull(), F.col("ib").isNotNull()
    return j.agg(
        F.count_if(has_a).cast("bigint").alias("ids_a"),
        F.count_if(has_b).cast("bigint").alias("ids_b"),
        F.count_if(has_a & has_b).cast("bigint").alias("both"),
        F.count_if(has_a & ~has_b).cast("bigint").alias("only_a"),
        F.count_if(has_b & ~has_a).cast("bigint").alias("only_b"),
        F.coalesce(F.sum("ra"), F.lit(0)).cast("bigint").alias("rows_a"),
        F.coalesce(F.sum("rb"), F.lit(0)).cast("bigint").alias("rows_b"),
        F.count_if(has_a & (F.col("ra") > 1)).cast("bigint").alias("repeated_ids_a"),
        F.count_if(has_b & (F.col("rb") > 1)).cast("bigint").alias("repeated_ids_b"),
    )


def run_id_overlap_summary(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _registers(spark, folder)
    return id_overlap(a, b)


def match_clusters(reg_a: DataFrame, reg_b: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """Entities: records connected through any chain of link pairs.

    Nodes are 'A:<ID>' and 'B:<ID>'; each is labelled with the smallest node
    of its connected component and the component's size.
    """
    parties = [(register_codes(r, attributes, id_col), p) for r, p in ((reg_a, "A:"), (reg_b, "B:"))]
    nodes = reduce(DataFrame.unionByName, (r.select(*attributes, F.concat(F.lit(p), id_col).alias("node")) for r, p in parties)).distinct()
    nodes = stored(nodes, "cluster_nodes")
    # A key held by both parties joins all its nodes; linking each to the smallest says the same with far fewer edges.
    ends = nodes.groupBy(*attributes).agg(F.min("node").alias("v"), F.max("node").alias("last"))
    shared = stored(ends.where(F.col("v").startswith("A:") & F.col("last").startswith("B:")).drop("last"), "cluster_keys")
    comp = stored(connected_components(nodes.join(shared, list(attributes)).select(F.col("node").alias("u"), "v")), "clusters")
    sizes = stored(comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")), "cluster_sizes")
    return comp.join(sizes, "component").select(
        F.substring("node", 1, 1).alias("party"),
        F.expr("substring(node, 3)").alias(id_col),
        F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"),
    )


def run_match_clusters(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _registers(spark, folder)
    return match_clusters(a, b)


# ---------------------------------------------------------------- reference SQL
# Brute-force DuckDB statements: they list the pairs the jobs above only count.


def _metrics_sql(pairs: str, size: str, true: str, noise: str = "NULL") -> str:
    return (
        f"SELECT ({size}) AS size, count(*) AS total_matches, "
        "count(*) FILTER (WHERE id_a = id_b AND id_a <> 'Fake Index') AS TP, "
        "count(*) - count(*) FILTER (WHERE id_a = id_b AND id_a <> 'Fake Index') AS FP, "
        "CASE WHEN count(*) = 0 THEN NULL ELSE "
        "(count(*) FILTER (WHERE id_a = id_b AND id_a <> 'Fake Index'))::DOUBLE / count(*) END AS precision, "
        f"CASE WHEN ({true}) = 0 THEN NULL ELSE "
        f"(count(*) FILTER (WHERE id_a = id_b AND id_a <> 'Fake Index'))::DOUBLE / ({true}) END AS recall, "
        f"CAST({noise} AS BIGINT) AS noise, CAST(NULL AS DOUBLE) AS prediction FROM ({pairs})"
    )


_RAW_TRUE = (
    "SELECT count(*) FROM (SELECT DISTINCT NCID FROM register_a WHERE NCID IS NOT NULL "
    "INTERSECT SELECT DISTINCT NCID FROM register_b)"
)
_ON6 = " AND ".join(f"a.{k} = b.{k}" for k in ATTRIBUTES)


def _encoded_pairs_sql(noise: int) -> str:
    return (
        f"SELECT a.NCID AS id_a, b.NCID AS id_b, a.res_city_desc FROM ({encoded_table_sql('register_a', SEED_A, noise)}) a "
        f"JOIN ({encoded_table_sql('register_b', SEED_B, noise)}) b ON {_ON6}"
    )


LINKAGE_METRICS_SQL = _metrics_sql(
    LINK_JOIN_SQL,
    "SELECT count(*) FROM received_a",
    "SELECT count(*) FROM (SELECT DISTINCT NCID FROM received_a WHERE NCID <> 'Fake Index' "
    "INTERSECT SELECT DISTINCT NCID FROM received_b WHERE NCID <> 'Fake Index')",
)
THREE_PARTY_LINKAGE_SQL = _metrics_sql(_encoded_pairs_sql(20), "SELECT count(*) FROM register_a", _RAW_TRUE, "20")
NOISE_SWEEP_METRICS_SQL = " UNION ALL ".join(
    f"SELECT noise, size, total_matches, TP, FP, precision, recall, prediction FROM "
    f"({_metrics_sql(_encoded_pairs_sql(lv), 'SELECT count(*) FROM register_a', _RAW_TRUE, str(lv))})"
    for lv in SWEEP_LEVELS
)
DECOY_PAIR_SHARE_SQL = (
    f"WITH ea AS ({encoded_table_sql('register_a', SEED_A)}), eb AS ({encoded_table_sql('register_b', SEED_B)}), "
    "p AS (SELECT a.NCID = 'Fake Index' AS da, b.NCID = 'Fake Index' AS db FROM ea a JOIN eb b ON a.last_name = b.last_name), "
    f"s AS (SELECT count(*) AS n FROM ea a JOIN eb b ON {_ON6} WHERE a.NCID = 'Fake Index' OR b.NCID = 'Fake Index') "
    "SELECT count(*) AS pairs, count(*) FILTER (WHERE da OR db) AS with_decoy, count(*) FILTER (WHERE da AND db) AS decoy_decoy, "
    "count(*) FILTER (WHERE NOT (da OR db)) AS real_real, (SELECT n FROM s) AS six_attribute_pairs_with_decoy FROM p"
)


def _subset_sql(subset: tuple[str, ...]) -> str:
    keep = " AND ".join(f"{c} IS NOT NULL" for c in (ID_COLUMN, *subset))
    codes = ", ".join(f"{phonetic_sql(c)} AS {c}" for c in subset)
    on = " AND ".join(f"a.{c} = b.{c}" for c in subset)
    return (
        f"SELECT '{'+'.join(subset)}' AS subset, {len(subset)} AS n_attributes, count(*) AS pairs, "
        "count(*) FILTER (WHERE a.NCID = b.NCID) AS TP FROM "
        f"(SELECT NCID, {codes} FROM register_a WHERE {keep}) a JOIN (SELECT NCID, {codes} FROM register_b WHERE {keep}) b ON {on}"
    )


ATTRIBUTE_SUBSET_METRICS_SQL = (
    "SELECT subset, CAST(n_attributes AS INTEGER) AS n_attributes, pairs, TP, "
    "CASE WHEN pairs = 0 THEN NULL ELSE TP::DOUBLE / pairs END AS precision, "
    f"TP::DOUBLE / ({_RAW_TRUE}) AS recall FROM ("
    + " UNION ALL ".join(_subset_sql(s) for s in subsets_of_interest())
    + ")"
)


def _codes_cte() -> str:
    codes = ", ".join(f"{phonetic_sql(a)} AS {a}" for a in ATTRIBUTES)
    keep = " AND ".join(f"{c} IS NOT NULL" for c in (ID_COLUMN, *ATTRIBUTES))
    return (
        f"ca AS (SELECT NCID, {codes} FROM register_a WHERE {keep}), "
        f"cb AS (SELECT NCID, {codes} FROM register_b WHERE {keep}), "
        f"rp AS (SELECT a.NCID AS id_a, b.NCID AS id_b, a.* FROM ca a JOIN cb b ON {_ON6})"
    )


CITY_PRECISION_SQL = (
    f"WITH {_codes_cte()} SELECT res_city_desc AS city_code, count(*) AS pairs, "
    "count(*) FILTER (WHERE id_a = id_b) AS TP, (count(*) FILTER (WHERE id_a = id_b))::DOUBLE / count(*) AS precision "
    "FROM rp GROUP BY res_city_desc"
)
FALSE_POSITIVE_PAIRS_SQL = (
    f"WITH {_codes_cte()} SELECT id_a, id_b, count(*) AS pairs FROM rp WHERE id_a <> id_b GROUP BY id_a, id_b"
)
UNIQUE_PAIRS_SQL = (
    f"WITH {_codes_cte()}, d AS (SELECT DISTINCT id_a, id_b FROM rp) "
    "SELECT id_a, id_b FROM d WHERE id_a IN (SELECT id_a FROM d GROUP BY id_a HAVING count(*) = 1) "
    "AND id_b IN (SELECT id_b FROM d GROUP BY id_b HAVING count(*) = 1)"
)
_AGREE = " UNION ALL ".join(
    f"SELECT '{a}' AS attribute, {i} AS pos, count(*) AS pairs, count(*) FILTER (WHERE a.{a} = b.{a}) AS agree "
    "FROM ca a JOIN cb b ON a.NCID = b.NCID"
    for i, a in enumerate(ATTRIBUTES)
)
ATTRIBUTE_AGREEMENT_RATES_SQL = (
    f"WITH {_codes_cte()} SELECT attribute, pairs, agree, CASE WHEN pairs = 0 THEN NULL ELSE agree::DOUBLE / pairs END AS rate "
    f"FROM ({_AGREE})"
)
_MISSED_DIFF = ", ".join(
    f"CASE WHEN NOT EXISTS (SELECT 1 FROM ca x JOIN cb y ON x.NCID = y.NCID AND x.{a} = y.{a} WHERE x.NCID = i.NCID) "
    f"THEN '{a}' END"
    for a in ATTRIBUTES
)
MISSED_TRUE_MATCHES_SQL = (
    f"WITH {_codes_cte()}, ids AS (SELECT DISTINCT NCID FROM register_a WHERE NCID IS NOT NULL "
    "INTERSECT SELECT DISTINCT NCID FROM register_b), "
    "m AS (SELECT i.NCID, (i.NCID NOT IN (SELECT NCID FROM ca) OR i.NCID NOT IN (SELECT NCID FROM cb)) AS incomplete "
    "FROM ids i WHERE i.NCID NOT IN (SELECT id_a FROM rp WHERE id_a = id_b)) "
    f"SELECT i.NCID, i.incomplete, CASE WHEN i.incomplete THEN CAST([] AS VARCHAR[]) ELSE "
    f"list_filter([{_MISSED_DIFF}], lambda x: x IS NOT NULL) END AS differing FROM m i"
)
_EXTRA = ("midl_name", "street_name", "res_city_desc", "birth_age")
_SCORE = " + ".join(f"CAST(a.{c} = b.{c} AS INTEGER)" for c in _EXTRA)
MATCH_THRESHOLD_SELECTION_SQL = (
    f"WITH {_codes_cte()}, cand AS (SELECT a.NCID = b.NCID AS same, {_SCORE} AS score FROM ca a JOIN cb b "
    "ON a.last_name = b.last_name AND a.first_name = b.first_name), "
    "t AS (SELECT unnest(range(5)) AS t), "
    "c AS (SELECT CAST(t.t AS INTEGER) AS t, count(cand.score) AS predicted, count(cand.score) FILTER (WHERE cand.same) AS TP "
    "FROM t LEFT JOIN cand ON cand.score >= t.t GROUP BY t.t), "
    "pr AS (SELECT t, predicted, TP, CASE WHEN predicted = 0 THEN NULL ELSE TP::DOUBLE / predicted END AS precision, "
    f"CASE WHEN ({_RAW_TRUE}) = 0 THEN NULL ELSE TP::DOUBLE / ({_RAW_TRUE}) END AS recall FROM c), "
    "f AS (SELECT *, CASE WHEN precision + recall = 0 THEN NULL ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr) "
    "SELECT *, t = (SELECT t FROM f ORDER BY coalesce(f1, -1) DESC, t DESC LIMIT 1) AS chosen FROM f"
)
_AGREEMENTS = " + ".join(f"CAST(a.{c} = b.{c} AS INTEGER)" for c in ATTRIBUTES)
_WHICH = " ".join(f"WHEN a.{c} <> b.{c} THEN '{c}'" for c in ATTRIBUTES)
PARTIAL_AGREEMENT_LINK_SQL = (
    f"WITH {_codes_cte()} SELECT a.NCID AS id_a, b.NCID AS id_b, CAST({_AGREEMENTS} AS INTEGER) AS agreements, "
    f"CASE {_WHICH} END AS disagreeing FROM ca a JOIN cb b ON {_AGREEMENTS} >= 5"
)
ID_OVERLAP_SUMMARY_SQL = (
    "WITH a AS (SELECT NCID, count(*) AS r FROM register_a WHERE NCID IS NOT NULL GROUP BY NCID), "
    "b AS (SELECT NCID, count(*) AS r FROM register_b WHERE NCID IS NOT NULL GROUP BY NCID) "
    "SELECT (SELECT count(*) FROM a) AS ids_a, (SELECT count(*) FROM b) AS ids_b, "
    "(SELECT count(*) FROM a JOIN b USING (NCID)) AS both, "
    "(SELECT count(*) FROM a WHERE NCID NOT IN (SELECT NCID FROM b)) AS only_a, "
    "(SELECT count(*) FROM b WHERE NCID NOT IN (SELECT NCID FROM a)) AS only_b, "
    "(SELECT count(*) FROM register_a) AS rows_a, (SELECT count(*) FROM register_b) AS rows_b, "
    "(SELECT count(*) FROM a WHERE r > 1) AS repeated_ids_a, (SELECT count(*) FROM b WHERE r > 1) AS repeated_ids_b"
)
