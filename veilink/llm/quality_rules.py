"""Quality rules for documents: fixed limits, and outliers among texts of the same language and source.

Every text is described by a few statistics.  For each language and source,
the centre and covariance of the bulk of the texts are estimated robustly by
minimum covariance determinant: starting from medians, the estimate is
repeatedly made from the three quarters of texts nearest to it, until its
determinant stops falling.  A text far from the centre by Mahalanobis distance
is rejected.  All steps are aggregations over one row of numbers per text.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.llm.arrays import SPACE, let, other_columns
from veilink.sources.storage import stored

SYMBOLS, MARKS = "#*$%&|<>", "!?.,;:\"'()[]{}=_~^\\/+"
MIN_WORDS, MAX_REPEATED, WINDOW = 10, 0.20, 5
#: Share of texts that an estimate is made from.
BULK = 0.75
#: Fall of the determinant's logarithm up to which an estimate is settled, and groups up to which a table of one row each is sent to every task.
SETTLED = 1e-3
MOST_SENT_GROUPS = 20_000
#: Spread of each statistic assumed before any text is seen, the number of texts this counts for in a group,
#: and the share of its variance that is added to every estimate.
PRIOR_SPREAD = {"length": 1.0, "word_size": 0.25, "symbols": 0.5, "marks": 0.5, "lines": 1.0, "repeats": 2.0}
PRIOR_TEXTS, ADDED = 20, 0.1
#: Squared Mahalanobis distance beyond which a text is an outlier, and the median that it has for normal data in six dimensions.
MAX_DISTANCE, MEDIAN_DISTANCE = 50.0, 5.348

NAMES = list(PRIOR_SPREAD)
_GROUP = "_group"


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur twice or more in the text.

    Windows are compared by 64-bit hashes, within one text only.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(
        hashes,
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW)))
        ),
    )

    def covered(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        twice = let(
            placed,
            lambda p: F.filter(
                p,
                lambda x, i: (F.get(p, i - 1)["hash"] == x["hash"]).eqNullSafe(True)
                | (F.get(p, i + 1)["hash"] == x["hash"]).eqNullSafe(True),
            ),
        )
        starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
        steps = let(starts, lambda s: F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    found = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, found).otherwise(0)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_marks``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are divided by white space, characters are code points, a repeated
    line equals an earlier one and holds a word.  A null text has no words.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    size = F.length(whole)
    lines = F.filter(F.split(whole, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    words = F.array_remove(F.split(whole, f"{SPACE}+"), "")
    rows = docs.withColumns({"_words": words, "_lines": lines})
    new = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": size - F.length(F.translate(whole, SYMBOLS, "")),
        "n_marks": size - F.length(F.translate(whole, MARKS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": let(F.col("_words"), _repeated_words),
    }
    return rows.withColumns({n: c.cast("long") for n, c in new.items()}).drop("_words", "_lines")


def _x(name: str) -> str:
    """Column of a statistic on its scale."""
    return f"_x_{name}"


def _features() -> dict[str, Column]:
    """The statistics on scales where the bulk of texts is roughly normal."""

    def density(count: str, of: str) -> Column:
        return F.log1p(100.0 * F.col(count) / F.greatest(F.col(of), F.lit(1)))

    found = {
        "length": F.log1p(F.col("n_words").cast("double")),
        "word_size": F.log1p(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))),
        "symbols": density("n_symbols", "word_chars"),
        "marks": density("n_marks", "word_chars"),
        "lines": density("n_dup_lines", "n_words"),
        "repeats": density("n_repeat_words", "n_words"),
    }
    return {_x(n): c for n, c in found.items()}


def _group_key(language: str, source: str) -> Column:
    return F.to_json(F.struct(F.col(language).alias("language"), F.col(source).alias("source")))


def _distance() -> Column:
    """Squared distance of a row from the estimate beside it: whitened coordinates, squared and summed."""
    centred = [F.col(_x(n)) - F.col(f"mean_{n}") for n in NAMES]
    whitened = [reduce(add, (F.col(f"w_{i}_{j}") * centred[j] for j in range(i + 1))) for i in range(len(NAMES))]
    return reduce(add, (w * w for w in whitened))


def _estimate(moments: DataFrame) -> DataFrame:
    """Adds the whitening matrix ``w_i_j`` (inverse Cholesky factor) and ``log_det`` to means and covariances.

    Covariances are first drawn towards the prior spreads, so that constant
    statistics and small groups give no infinite distances.
    """
    size, out = len(NAMES), moments
    share = F.col("n") / (F.col("n") + PRIOR_TEXTS)
    shrunk = {}
    for i, a in enumerate(NAMES):
        for j in range(i + 1):
            prior = PRIOR_SPREAD[a] ** 2 if i == j else 0.0
            shrunk[f"c_{i}_{j}"] = share * F.col(f"cov_{i}_{j}") + (1 - share + ADDED) * prior
    out = out.withColumns(shrunk)
    for j in range(size):
        done = reduce(add, (F.col(f"l_{j}_{k}") ** 2 for k in range(j)), F.lit(0.0))
        out = out.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(F.col(f"c_{j}_{j}") - done, F.lit(1e-9))))
        below = {}
        for i in range(j + 1, size):
            done = reduce(add, (F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            below[f"l_{i}_{j}"] = (F.col(f"c_{i}_{j}") - done) / F.col(f"l_{j}_{j}")
        out = out.withColumns(below) if below else out
    for i in range(size):
        row = {f"w_{i}_{i}": 1 / F.col(f"l_{i}_{i}")}
        for j in range(i):
            row[f"w_{i}_{j}"] = -reduce(add, (F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i))) / F.col(f"l_{i}_{i}")
        out = out.withColumns(row)
    kept = [_GROUP, *(f"mean_{n}" for n in NAMES), *(f"w_{i}_{j}" for i in range(size) for j in range(i + 1))]
    log_det = reduce(add, (2 * F.log(F.col(f"l_{i}_{i}")) for i in range(size)))
    return out.select(*kept, log_det.alias("log_det"))


def _moments(rows: DataFrame) -> DataFrame:
    pairs = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]
    return rows.groupBy(_GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        *(F.avg(_x(n)).alias(f"mean_{n}") for n in NAMES),
        *(F.covar_pop(_x(NAMES[i]), _x(NAMES[j])).alias(f"cov_{i}_{j}") for i, j in pairs),
    )


def _beside(rows: DataFrame, groups: DataFrame, how: str = "left") -> DataFrame:
    """``rows`` with the columns of their group in ``groups``, a stored table; an inner join leaves out rows of other groups.

    Few groups are sent to every task; with many, both sides are shuffled and
    adaptive execution splits the large ones.
    """
    few = groups.count() <= MOST_SENT_GROUPS
    return rows.join(F.broadcast(groups) if few else groups, _GROUP, how)


def robust_estimates(features: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group of ``features`` (a stored table).

    Each step keeps, per group, the ``BULK`` of texts nearest to the last
    estimate and estimates anew, which lowers the determinant.  A group whose
    determinant no longer falls is settled and takes no part in later steps.
    """

    def fixed(table: DataFrame) -> DataFrame:
        return stored(table, "quality_estimates")

    medians = features.groupBy(_GROUP).agg(*(F.percentile_approx(_x(n), 0.5, 1000).alias(f"mean_{n}") for n in NAMES))
    spreads = {f"cov_{i}_{j}": F.lit(PRIOR_SPREAD[NAMES[i]] ** 2 if i == j else 0.0) for i in range(len(NAMES)) for j in range(i + 1)}
    # Medians are no estimate from a bulk, so there is no determinant yet to compare with.
    moving = fixed(_estimate(medians.withColumns({"n": F.lit(0)} | spreads)).withColumn("log_det", F.lit(float("inf"))))
    settled = []
    while not moving.isEmpty():
        placed = _beside(features, moving, "inner").select(_GROUP, *map(_x, NAMES), _distance().alias("distance"))
        cut = fixed(placed.groupBy(_GROUP).agg(F.percentile_approx("distance", BULK, 1000).alias("cut")))
        new = _estimate(_moments(_beside(placed, cut).where("distance <= cut")))
        new = fixed(new.join(moving.select(_GROUP, F.col("log_det").alias("before")), _GROUP))
        falls = F.col("before") - F.col("log_det") > SETTLED
        settled.append(new.where(~falls).drop("before", "log_det"))
        moving = new.where(falls).drop("before")
    estimate = fixed(reduce(DataFrame.unionAll, settled, moving.drop("log_det")))
    # Distances of the bulk alone are too short; their median sets them right.
    placed = _beside(features, estimate).select(_GROUP, _distance().alias("distance"))
    middle = placed.groupBy(_GROUP).agg(F.percentile_approx("distance", 0.5, 1000).alias("middle"))
    scale = F.greatest(F.col("middle") / MEDIAN_DISTANCE, F.lit(1.0))
    return fixed(estimate.join(middle, _GROUP).withColumn("scale", scale).drop("middle"))


def _described(docs: DataFrame, text: str, language: str, source: str) -> DataFrame:
    rows = text_statistics(docs.withColumn(_GROUP, _group_key(language, source)), text)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MAX_REPEATED * F.col("n_words"))
    return rows.withColumns({"base_failed": failed} | _features())


def _judged(rows: DataFrame, described: DataFrame) -> DataFrame:
    """``rows`` with ``distance`` and ``kept``, by estimates over the stored ``described``."""
    estimates = robust_estimates(described.where(~F.col("base_failed")).select(_GROUP, *map(_x, NAMES)))
    judged = _beside(rows, estimates).withColumn("distance", _distance() / F.col("scale"))
    far = F.coalesce(F.col("distance") > MAX_DISTANCE, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~far)


def judge_documents(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` without its text, plus the statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ten words, or more than a fifth of the words
    in repeated passages.  Other texts are kept unless their squared distance
    from the bulk of their language and source exceeds ``MAX_DISTANCE``.
    Null languages and sources are values of their own.  One row per input
    row; columns of ``docs`` with the new names are replaced.
    """
    rows = stored(_described(docs, text, language, source).drop(text), "quality_features")
    new = ["base_failed", "distance", "kept"]
    rest = other_columns(rows, _GROUP, *map(_x, NAMES), *new)
    return _judged(rows, rows).select(*rest, *new)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``text``, ``lang``, ``source``) that the rules keep, unchanged.

    Statistics are computed twice, which costs less than storing the texts
    beside them.
    """
    packed = docs.select("text", "lang", "source", F.struct(*docs.columns).alias("_doc"))
    rows = _described(packed, "text", "lang", "source")
    described = stored(rows.select(_GROUP, "base_failed", *map(_x, NAMES)), "quality_features")
    return _judged(rows, described).where("kept").select("_doc.*")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "source", "text")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return judge_documents(docs).select(columns)
