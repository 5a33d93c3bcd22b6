"""Page addresses judged by rules for known sites and by a classifier for all others."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

# Made-up addresses of the kinds of site to keep and to leave out, one per line.
KEEP_URLS = """
https://www.city-library.example/catalogue/history
https://news.daily-courier.example/2024/03/council-vote
https://blog.gardeners.example/en/pruning-roses
https://docs.compiler-project.example/manual/install.html
https://www.university.example/department/physics/papers
https://museum.example/en/collection/412
http://recipes.home-cooking.example/soup/lentil
https://wiki.open-maps.example/rivers/danube
https://forum.woodworkers.example/thread/8841?page=2
https://journal.medicine.example/articles/55-heart
https://www.weather-service.example/forecast/north
https://m.railway.example/timetable/south-line
https://www.school-district.example/news/term-dates
https://blog.astronomy.example/fr/123
https://essays.example/de/45.html
https://stories.example/es/678/
http://archive.letters.example/1912/june
https://code.example/projects/parser/readme
https://www.parliament.example/debates/2023/health
https://science.example/en/990?utm_source=feed
https://travel-notes.example/en/221#top
http://blog.poetry.example/en/474.html
https://m.magazine.example/es/533
https://www.theatre.example/programme/winter
https://local-history.example/fr/825?page=2&ref=x
https://www.education-station.example/en/12
http://blog.translation-notes.example/de/331.html
https://m.nation-stories.example/en/190/
https://the-other-garden.example/fr/77#top
https://nothing-but-birds.example/en/728
http://www.weather-then-and-now.example/es/9981
https://blog.thinking-aloud.example/en/450
https://m.mathematics-online.example/en/88.html
""".split()
DROP_URLS = """
http://www.cheap-pills-online.example/buy/viagra
https://casino-bonus.example/free-spins/jackpot
http://spam-links.example/farm/page/9981
https://hot-xxx-videos.example/adult/cams
http://free-download-crack.example/keygen/full
https://payday-loans-fast.example/apply-now
http://best-replica-watches.example/cheap/rolex
https://seo-link-farm.example/directory/links
http://pharmacy-discount-pills.example/order/cialis
https://online-poker-casino.example/win/cash
http://www.spam-offers.example/en/450?page=2&ref=x
https://adult-dating-xxx.example/girls
http://cheap-meds.example/en/728
https://betting-jackpot.example/odds/bonus
http://earn-money-fast.example/click-here
https://porn-tube-free.example/videos/hot
http://pills-without-prescription.example/cheap
https://link-farm.example/en/12?utm_source=feed
http://torrent-crack-free.example/download/serial
https://crypto-doubler-bonus.example/free-coins
http://spam-blog-network.example/de/331.html
https://weight-loss-miracle-pills.example/order-now
http://cheap-essay-writing.example/buy/essay
https://slots-casino-free.example/fr/77#top
http://click-farm.example/es/190/
https://free-bets-daily.example/odds/today
http://adult-cams.example/en/60
https://m.free-spins-bets.example/en/204/
http://www.cheap-viagra-pills.example/fr/15
""".split()


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of an address; both empty for null or where ``://`` is missing.

    Only A-Z of the host are lower-cased.  The path ends before ``?`` or ``#``.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(whole, pattern, 1), UPPER, LOWER), F.regexp_extract(whole, pattern, 2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, else null."""
    fits = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    ]
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*fits, none)


def _grams(text: Column, tag: str, sizes: tuple[int, ...]) -> Column:
    """Character n-grams of a text, marked with ``tag`` so that host and path count apart."""

    def of(n: int) -> Column:
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat(F.lit(tag), F.substring(text, i, F.lit(n))))

    return reduce(F.concat, map(of, sizes))


def _featured(urls: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    return urls.withColumn("grams", F.concat(_grams(F.col("host"), "h:", sizes), _grams(F.col("path"), "p:", sizes)))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small table that the classifier learns from: ``url`` and ``label`` (1: leave out)."""
    return spark.createDataFrame([(u, 0.0) for u in KEEP_URLS] + [(u, 1.0) for u in DROP_URLS], "url string, label double")


def train_url_model(
    labelled: DataFrame, sizes: tuple[int, ...] = (3, 4, 5), features: int = 1 << 18, penalty: float = 0.01
) -> PipelineModel:
    """Logistic regression on hashed character n-grams of host and path, from ``url`` and ``label`` (0 or 1)."""
    host, path = url_parts(F.col("url"))
    rows = _featured(labelled.select(host.alias("host"), path.alias("path"), "label"), sizes)
    stages = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(regParam=penalty, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(rows)


def judge_urls(
    pages: DataFrame,
    model: PipelineModel,
    rules: tuple[Rule, ...] = RULES,
    threshold: float = 0.6,
    url: str = "url",
    key: str = "page_id",
    sizes: tuple[int, ...] = (3, 4, 5),
) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``p_block`` of every row of ``pages``.

    A rule that fits decides; else the page is blocked where the model gives
    leaving it out a probability above ``threshold``.  Null and malformed
    addresses have an empty host and path and are judged like any other.
    """
    host, path = url_parts(F.col(url))
    rows = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    scored = model.transform(_featured(rows, sizes)).withColumn("p_block", vector_to_array("probability")[1])
    found = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("p_block") > threshold, "block").otherwise("allow")
    return scored.withColumn("found", found).select(
        key, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"), "p_block"
    )


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every page, by rule where one fits and by the classifier elsewhere."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), train_url_model(labelled_urls(spark)))
