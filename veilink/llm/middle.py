"""Fill-in-the-middle training texts: a document cut in three, its middle moved to the end.

A text of n characters is cut by one pattern made for its row.  Its groups take
fixed numbers of characters with possessive quantifiers, so the match never
backtracks, and the replacement puts the three pieces in their new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.llm.arrays import other_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Percentages of texts that are cut, and of those that start with the suffix.
CUT_SHARE = 90
SUFFIX_FIRST_SHARE = 20

_UNIT = "(?s)."
_LONG_UNIT_CHARS = 4096
_LONG_UNIT = f"(?s).{{{_LONG_UNIT_CHARS}}}+"
# The three orders: what to write for a matched text, and how its pieces are found and put back.
_ORDERS = {
    "psm": (f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\z", "$1$3$2"),
    "spm": (f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2", rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\z", "$2$3$1"),
}


def text_length(text: Column) -> Column:
    """Characters (code points) of a text, counted in long stretches and then one by one."""
    stretches = F.regexp_count(text, F.lit(_LONG_UNIT)) * _LONG_UNIT_CHARS
    return stretches + F.regexp_count(F.substring(text, stretches + 1, F.lit(_LONG_UNIT_CHARS)), F.lit(_UNIT))


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2^32, drawn from the document's id."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def move_middles(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    seed: int = 1,
    cut_share: int = CUT_SHARE,
    suffix_first_share: int = SUFFIX_FIRST_SHARE,
) -> DataFrame:
    """``docs`` without its text, plus ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Cuts, form and order depend on the seed and the id alone; rows with the
    same id are cut alike, and a null id counts as an empty one.  A text that
    is empty, holds one of the three marks or is not drawn stays as it is:
    its form is ``plain`` and it has no cuts.  A null text is an empty one.
    Columns of ``docs`` with the name of a new one are replaced.
    """
    rest = [F.col(f"`{c}`") for c in other_columns(docs, text, "n", "form", "prefix_chars", "middle_chars", "output")]
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(*rest, whole.alias("_text"), F.array(*_draws(F.col(doc_id), seed)).alias("_draw"))
    rows = rows.withColumn("n", text_length(F.col("_text")).cast("long"))
    first, second, drawn, order = (F.col("_draw")[i] for i in range(4))
    marked = F.rlike("_text", F.lit("|".join((PREFIX, SUFFIX, MIDDLE))))
    form = (
        F.when((F.col("n") == 0) | marked | (drawn % 100 >= cut_share), "plain")
        .when(order % 100 < suffix_first_share, "spm")
        .otherwise("psm")
    )
    cuts = [first % (F.col("n") + 1), second % (F.col("n") + 1)]
    rows = rows.withColumns({"form": form, "_from": F.least(*cuts), "_size": F.abs(cuts[0] - cuts[1])})
    pattern = F.format_string(r"(?s)\A(.{%d}+)(.{%d}+)(.*+)\z", "_from", "_size")
    replacement = F.when(F.col("form") == "spm", _ORDERS["spm"][0]).otherwise(_ORDERS["psm"][0])
    is_cut = F.col("form") != "plain"
    return rows.select(
        *rest,
        "n",
        "form",
        F.when(is_cut, F.col("_from")).alias("prefix_chars"),
        F.when(is_cut, F.col("_size")).alias("middle_chars"),
        F.when(is_cut, F.regexp_replace("_text", pattern, replacement)).otherwise(F.col("_text")).alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output was made from.  Cut texts hold no marks, so the first of each mark is the right one."""
    for name, (_, pattern, back) in _ORDERS.items():
        output = F.when(form == name, F.regexp_replace(output, F.lit(pattern), F.lit(back))).otherwise(output)
    return output


def run_move_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in its fill-in-the-middle form: cuts, and digests of the output and of the text restored from it."""
    moved = move_middles(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    texts = {"output_sha256": F.col("output"), "restored_sha256": restored_text(F.col("output"), F.col("form"))}
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *(F.sha2(t, 256).alias(name) for name, t in texts.items())
    )
