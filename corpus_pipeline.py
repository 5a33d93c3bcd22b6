"""From raw documents to token ids for training, in stages that each hand on a table.

Documents of low quality go, one of each group of near copies stays, documents
that hold benchmark items go, credentials are blanked, and what is left is
encoded with a SentencePiece vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veilink.llm.decontamination import drop_contaminated
from veilink.llm.quality_rules import keep_good_documents
from veilink.llm.secrets import redact_secrets
from veilink.llm.simhash import drop_near_duplicates
from veilink.llm.unigram import sentencepiece_documents
from veilink.sources.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return redact_secrets(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return sentencepiece_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secrets", documents_without_secrets),
    ("sentencepiece", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; each stage's result is stored and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
