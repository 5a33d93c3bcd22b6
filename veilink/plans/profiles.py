"""Profiles of clear registers: what makes rows incomplete, odd, repeated or skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilink import ATTRIBUTES, ID_COLUMN
from veilink.functions import is_ascii_digits, phonetic_code
from veilink.functions.sql_text import phonetic_sql
from veilink.operators.linking import all_present
from veilink.operators.ranking import for_each_name, unpivot_values
from veilink.sources.tables import as_text, load_table

COLUMNS = (ID_COLUMN, *ATTRIBUTES)
# White space as the profiles count it: space, tab and line breaks.
WHITE = "[ \\t\\n\\r]"


def null_profile(df: DataFrame, source: str, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Per column: nulls, '' , blanks, padded values, 'NA', and incomplete rows.

    One aggregation over the table (partial aggregates per task), then one
    row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(~all_present(columns)).alias("incomplete_rows")]
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`")
        blank = v.rlike(f"^{WHITE}+$")
        aggs += [
            F.count_if(v.isNull()).alias(f"nulls{i}"),
            F.count_if(v == "").alias(f"empty{i}"),
            F.count_if(blank).alias(f"blank{i}"),
            F.count_if((v != "") & ~blank & v.rlike(f"^{WHITE}|{WHITE}$")).alias(f"padded{i}"),
            F.count_if(v == "NA").alias(f"na{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                *[F.col(f"{k}{i}").alias(k) for k in ("nulls", "empty", "blank", "padded", "na")],
            )
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.lit(source).alias("source"), "rows", "incomplete_rows", F.inline(rows)).select(
        "source", "column_name", "rows", "nulls", "empty", "blank", "padded", "na", "incomplete_rows"
    )


def column_profile(df: DataFrame, source: str, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Per column, non-null values: counts, distinct (exact and upper-cased), lengths, odd content.

    Values are first reduced to (column, value) -> rows, so every later
    statistic works on distinct values only.
    """
    cells = unpivot_values(df, columns, name="column_name").where(F.col("value").isNotNull())
    distinct = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    report = distinct.groupBy("column_name").agg(
        F.sum("n").alias("values"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.count_distinct(F.upper("value")).alias("distinct_upper"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
        F.sum(F.when(F.col("value").rlike("[^\\x00-\\x7F]"), F.col("n")).otherwise(0)).alias("non_ascii"),
        F.sum(F.when(~is_ascii_digits("value"), F.col("n")).otherwise(0)).alias("not_digits"),
    ).select(
        "column_name", F.col("values").cast("bigint"), F.col("distinct_values").cast("bigint"),
        F.col("distinct_upper").cast("bigint"), F.col("min_length").cast("int"), F.col("max_length").cast("int"),
        F.col("non_ascii").cast("bigint"), F.col("not_digits").cast("bigint"),
    )
    counts = ["values", "distinct_values", "distinct_upper", "non_ascii", "not_digits"]
    every = for_each_name(report, "column_name", columns, counts)
    return every.select(F.lit(source).alias("source"), *every.columns)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Each distinct row that occurs more than once, with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")


def duplicate_ids(df: DataFrame, id_col: str = ID_COLUMN, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """IDs on two or more rows: rows, distinct versions, attributes that differ.

    Rows are first reduced to distinct versions with their counts, so an ID
    repeated on very many identical rows costs one row in the second step.
    A null counts as a value of its own.
    """
    versions = df.where(F.col(id_col).isNotNull()).groupBy(id_col, *attributes).agg(F.count(F.lit(1)).alias("n"))
    aggs = [F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions")]
    for i, a in enumerate(attributes):
        missing = F.col(a).isNull()
        differs = (F.min(a) != F.max(a)) | (F.max(missing) & ~F.min(missing))
        aggs.append(F.coalesce(differs, F.lit(False)).alias(f"k{i}"))
    per_id = versions.groupBy(id_col).agg(*aggs).where("rows >= 2")
    names = F.array(*[F.when(F.col(f"k{i}"), F.lit(a)) for i, a in enumerate(attributes)])
    return per_id.select(
        id_col, F.col("rows").cast("bigint"), F.col("versions").cast("bigint"),
        F.filter(names, lambda x: x.isNotNull()).alias("differing"),
    )


def city_skew(df: DataFrame, city: str = "res_city_desc", top: int = 20) -> DataFrame:
    """The ``top`` city codes by rows, with share of all rows and raw spellings.

    Counting per code is a partially aggregated group-by; the top rows are
    taken with a distributed ordered limit, and only those rows are ranked.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    groups = df.groupBy(phonetic_code(city).alias("city_code")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(city)).alias("spellings")
    )
    best = groups.orderBy(F.col("rows").desc(), F.col("city_code").asc_nulls_last()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("city_code").asc_nulls_last()))
    )
    return ranked.select(
        F.col("rank").cast("int"), "city_code", F.col("rows").cast("bigint"),
        (F.col("rows") / total).alias("share"), F.col("spellings").cast("bigint"),
    )


# ---------------------------------------------------------------- runs


def _both(spark: SparkSession, folder: str, fn) -> DataFrame:
    parts = [fn(as_text(load_table(spark, folder, n)), n) for n in ("register_a", "register_b")]
    return parts[0].unionByName(parts[1])


def run_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, null_profile)


def run_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, column_profile)


def run_duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_rows(as_text(load_table(spark, folder, "register_a")))


def run_duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_ids(as_text(load_table(spark, folder, "register_a")))


def run_city_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    return city_skew(as_text(load_table(spark, folder, "register_a")))


# ---------------------------------------------------------------- reference SQL

_W = "[ \\t\\n\\r]"


def _null_sql(table: str) -> str:
    inc = " OR ".join(f"{c} IS NULL" for c in COLUMNS)
    return " UNION ALL ".join(
        f"SELECT '{table}' AS source, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"count(*) FILTER (WHERE {c} = '') AS empty, count(*) FILTER (WHERE regexp_full_match({c}, '{_W}+')) AS blank, "
        f"count(*) FILTER (WHERE {c} <> '' AND NOT regexp_full_match({c}, '{_W}+') AND regexp_matches({c}, '^{_W}|{_W}$')) AS padded, "
        f"count(*) FILTER (WHERE {c} = 'NA') AS na, count(*) FILTER (WHERE {inc}) AS incomplete_rows FROM {table}"
        for c in COLUMNS
    )


def _col_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS source, '{c}' AS column_name, count({c}) AS values, count(DISTINCT {c}) AS distinct_values, "
        f"count(DISTINCT upper(replace({c}, 'ß', 'SS'))) AS distinct_upper, CAST(min(length({c})) AS INTEGER) AS min_length, "
        f"CAST(max(length({c})) AS INTEGER) AS max_length, count(*) FILTER (WHERE regexp_matches({c}, '[^\\x00-\\x7F]')) AS non_ascii, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '[0-9]+')) AS not_digits FROM {table}"
        for c in COLUMNS
    )


NULL_PROFILE_SQL = f"{_null_sql('register_a')} UNION ALL {_null_sql('register_b')}"
COLUMN_PROFILE_SQL = f"{_col_sql('register_a')} UNION ALL {_col_sql('register_b')}"
DUPLICATE_ROW_REPORT_SQL = (
    f"SELECT {', '.join(COLUMNS)}, count(*) AS copies FROM register_a GROUP BY ALL HAVING count(*) >= 2"
)
_DIFF = ", ".join(
    f"CASE WHEN count(DISTINCT {a}) + max(CAST({a} IS NULL AS INTEGER)) > 1 THEN '{a}' END" for a in ATTRIBUTES
)
DUPLICATE_ID_REPORT_SQL = (
    f"SELECT NCID, count(*) AS rows, count(DISTINCT ({', '.join(ATTRIBUTES)})) AS versions, "
    f"list_filter([{_DIFF}], lambda x: x IS NOT NULL) AS differing "
    "FROM register_a WHERE NCID IS NOT NULL GROUP BY NCID HAVING count(*) >= 2"
)
CITY_SKEW_REPORT_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY rows DESC, city_code ASC NULLS LAST) AS INTEGER) AS rank, city_code, rows, "
    "rows / (SELECT count(*) FROM register_a) AS share, spellings FROM ("
    f"SELECT {phonetic_sql('res_city_desc')} AS city_code, count(*) AS rows, count(DISTINCT res_city_desc) AS spellings "
    "FROM register_a GROUP BY 1) ORDER BY rank LIMIT 20"
)
