"""Credentials in texts, told from examples by how many owners publish them.

Some credentials give themselves away by their form and are always reported.
Others are only long random strings.  Those are judged by the whole
corpus: a string that many owners publish in many places is a copied example,
any other looks live and is reported as well.  Copies of one text say nothing
about how widely a string is used and count once.  Only digests of candidates
are compared; no table here holds a credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.llm.arrays import located
from veilink.sources.storage import stored

# Kind, pattern, group that holds the secret, and its least length, in reporting order.
KNOWN_FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Strings that are credentials unless they are widely copied: 24 characters or more with upper-case, lower-case and digits.
CANDIDATE = ("random", r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{24,}", 0, 24)
# Such strings are random when most of them is left without these words and numbers.
WORDS = "[A-Z]?[a-z]{3,}|[A-Z]{4,}|[0-9]{5,}"
LEAST_RANDOM_CHARS, LEAST_RANDOM_SHARE = 16, 60
# What follows a key name as part of a sentence or as a setting's name is no credential.
PLAIN_WORDS = "^[A-Za-z]?[a-z]+([._-]+([A-Za-z]?[a-z]+)?)*$"
KINDS = [k for k, *_ in (*KNOWN_FORMS, CANDIDATE)]
# Owners, and repositories, from which on a candidate is an example.
COPIED_BY = 10
REDACTED = "[redacted]"

_SPAN = "start:int,rank:int,end:int,secret:int,digest:string"


def _is_random(value: Column) -> Column:
    """Whether a string is more than words, numbers and marks: paths, addresses and names in code are not."""
    joined = F.regexp_replace(value, "[+/_-]", "")
    left = F.length(F.regexp_replace(joined, WORDS, ""))
    return (left >= LEAST_RANDOM_CHARS) & (100 * left >= LEAST_RANDOM_SHARE * F.length(joined))


def _spans(text: Column, form: tuple[str, str, int, int]) -> Column:
    kind, pattern, group, least = form
    fits = (lambda v: F.length(v) >= least) if form != CANDIDATE else _is_random
    return F.transform(
        F.filter(located(text, pattern, group), lambda m: fits(m["value"])),
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            m["end"].alias("end"),
            F.when(~F.rlike(m["value"], F.lit(PLAIN_WORDS)), m["end"] - F.length(m["value"])).alias("secret"),
            F.sha2(m["value"], 256).alias("digest"),
        ),
    )


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    owner: str = "source",
    repository: str = "doc_id",
    copied_by: int = COPIED_BY,
    keep_text: bool = False,
) -> DataFrame:
    """``docs`` with ``secrets``: ``array<struct<start, rank, end, secret, digest, n_owners, n_repositories>>`` by start, then kind.

    ``rank`` is the kind's place in ``KINDS``.  ``secret`` is where the credential itself
    starts, behind its key name; it is null where plain words follow the name.  Spans of known forms are all
    there; other candidates only where fewer than ``copied_by`` owners or fewer
    than ``copied_by`` repositories have them and no known form overlaps them.
    Both are counted over distinct texts: of rows with the same text, one counts.
    A null owner or repository counts as one of its own.  A null text has none.
    Every input row is returned, without its text unless ``keep_text``.
    """
    known = F.sort_array(F.concat(*(_spans(F.col("_text"), f) for f in KNOWN_FORMS)))
    rows = docs.drop("secrets").withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    rows = rows.withColumn("_known", known).withColumn("_other", _spans(F.col("_text"), CANDIDATE))
    free = F.filter("_other", lambda o: ~F.exists("_known", lambda k: (k["start"] < o["end"]) & (o["start"] < k["end"])))
    rows = rows.withColumn("_found", F.concat("_known", free)).withColumn("_row", F.monotonically_increasing_id())
    rows = rows.withColumn("_copy", F.sha2("_text", 256)).drop("_text", "_known", "_other", *([] if keep_text else [text]))
    rows = stored(rows, name="secret_candidates")

    # Counted apart, so that a string in very many texts never gathers in one task.
    has = rows.where(F.size("_found") > 0)
    each = has.select("_row", "_copy", F.explode("_found").alias("span"), F.col(owner).alias("o"), F.col(repository).alias("r"))
    each = each.withColumn("digest", F.col("span.digest"))
    one = F.count(F.lit(1))
    # The row that counts is drawn by hash, so that an owner who copies much does not stand for all others.
    drawn = F.min(F.struct(F.xxhash64("_copy", "o").alias("draw"), "o", "r")).alias("first")
    texts = each.groupBy("digest", "_copy").agg(drawn).select("digest", "first.o", "first.r")
    owners = texts.select("digest", "o").distinct().groupBy("digest").agg(one.alias("n_owners"))
    places = texts.select("digest", "r").distinct().groupBy("digest").agg(one.alias("n_repositories"))
    spread = stored(owners.join(places, "digest"), name="secret_owners")
    live = (F.col("span.rank") < len(KNOWN_FORMS)) | (F.least("n_owners", "n_repositories") < copied_by)
    span = F.struct("span.start", "span.rank", "span.end", "span.secret", "digest", "n_owners", "n_repositories")
    judged = each.join(spread, "digest").where(live).groupBy("_row").agg(F.sort_array(F.collect_list(span)).alias("secrets"))
    none = F.array().cast(f"array<struct<{_SPAN},n_owners:bigint,n_repositories:bigint>>")
    with_spans = has.join(judged, "_row", "left").withColumn("secrets", F.coalesce("secrets", none))
    without = rows.where(F.size("_found") == 0).withColumn("secrets", none)
    return with_spans.unionByName(without).drop("_row", "_copy", "_found")


def redact(text: Column, secrets: Column) -> Column:
    """``text`` with each credential, or run of overlapping ones, replaced by a mark.  Key names and plain words stay."""
    found = F.filter(secrets, lambda s: s["secret"].isNotNull())
    found = F.sort_array(F.transform(found, lambda s: F.struct(s["secret"].alias("start"), s["end"].alias("end"))))
    walked = F.aggregate(
        found,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["parts"])
            .otherwise(F.concat(acc["parts"], F.array(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(REDACTED))))
            .alias("parts"),
        ),
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))),
    )
    return F.when(F.size(secrets) > 0, walked).otherwise(text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the credentials in ``text`` replaced; all rows and columns stay."""
    packed = docs.select("doc_id", "source", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("_doc"))
    found = find_secrets(packed, keep_text=True)
    return found.select("_doc.*", redact(F.col("text"), F.col("secrets")).alias("text")).select(docs.columns)


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document: counts by known form, and all spans with a digest of those of known form."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    found = find_secrets(docs)
    base = F.filter("secrets", lambda s: s["rank"] < len(KNOWN_FORMS))
    ranks = F.transform("secrets", lambda s: s["rank"])
    counts = [
        (F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{kind}")
        for i, (kind, *_) in enumerate(KNOWN_FORMS)
    ]
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"))
