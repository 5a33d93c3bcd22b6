"""Replace attributes by phonetic codes, digests, or digests of codes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilink.functions import digest, encoded, phonetic_code


def _replace(df: DataFrame, attributes: Sequence[str], fn: Callable[[Column], Column]) -> DataFrame:
    wanted = set(attributes)
    return df.select([fn(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def phonetic_encode(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Each attribute replaced by its phonetic code; other columns untouched."""
    return _replace(df, attributes, phonetic_code)


def hash_encode(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Each attribute replaced by the SHA-256 of its value as it is."""
    return _replace(df, attributes, digest)


def encode_attributes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Each attribute replaced by the digest of its phonetic code.

    Names and order of the columns are kept and the ID stays in clear.
    """
    return _replace(df, attributes, encoded)
