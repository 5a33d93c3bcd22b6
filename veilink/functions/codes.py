"""Phonetic codes, digests and decoy codes as built-in Spark expressions.

Everything here returns a ``Column`` made of JVM-side functions, so the
expressions stay inside whole-stage code generation and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters a decoy code may start with: 'A' plus 0..24, so 'A' to 'Y'.
DECOY_LETTERS = 25
# Digits of a decoy code are 0..5.
DECOY_DIGITS = 6
# Leads packed values that are not digests, which makes them longer than a packed digest.
_UNPACKED = bytes(33)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phonetic_code(c: Column | str) -> Column:
    """Soundex of the whole cell, after full Unicode upper-casing.

    Null stays null and '' stays ''.  When the upper-cased value starts with
    A-Z the code is Spark's American Soundex.  Otherwise the first character is
    kept as it is and the three digits are those of the rest of the value, as
    if it had started with a vowel: '45' gives '4000', ' Smith' gives ' 253'.
    Letter case never matters because the value is upper-cased first.
    """
    u = F.upper(_col(c))
    first = F.substring(u, 1, 1)
    rest_digits = F.substring(F.soundex(F.concat(F.lit("A"), F.substring(u, 2, 1 << 30))), 2, 3)
    return (
        F.when(u == "", F.lit(""))
        .when(first.rlike("^[A-Z]$"), F.soundex(u))
        .otherwise(F.concat(first, rest_digits))
    )


def digest(c: Column | str) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of a value; null stays null."""
    return F.sha2(_col(c), 256)


def encoded(c: Column | str) -> Column:
    """Digest of the phonetic code: the value a third party receives."""
    return digest(phonetic_code(c))


def is_digest(c: Column | str) -> Column:
    """True for exactly 64 characters of 0-9 and a-f; null for null."""
    return _col(c).rlike(r"\A[0-9a-f]{64}\z")


def packed_digest(c: Column | str) -> Column:
    """A value as bytes, for rows that move between tasks: a digest takes 32 instead of 64; null stays null.

    Received digests can be damaged, so every other text is kept as it is.
    """
    return F.when(is_digest(c), F.unhex(_col(c))).otherwise(F.concat(F.lit(_UNPACKED), _col(c).cast("binary")))


def unpacked_digest(c: Column | str) -> Column:
    """The value that :func:`packed_digest` was given."""
    c = _col(c)
    return F.when(F.octet_length(c) == 32, F.lower(F.hex(c))).otherwise(F.substring(c, len(_UNPACKED) + 1, 1 << 30).cast("string"))


def is_ascii_digits(c: Column | str) -> Column:
    """True for one or more ASCII digits."""
    return _col(c).rlike(r"\A[0-9]+\z")


def _draw(h: Column, j: int) -> Column:
    """Unsigned integer of hex characters 8j+1 .. 8j+8 of a digest."""
    return F.conv(F.substring(h, 8 * j + 1, 8), 16, 10).cast("bigint")


def decoy_code(seed: Column | str, i: Column | str, name: Column | str) -> Column:
    """Random-looking phonetic code for decoy row ``i`` and attribute ``name``.

    h = sha256(seed || '|' || i || '|' || name); the code is the letter
    chr(65 + d0 mod 25) followed by d1, d2, d3 mod 6, where dj is the unsigned
    integer of hex characters 8j+1 .. 8j+8 of h.  The result depends only on
    its three inputs, so any partitioning gives the same decoys.
    """
    h = F.sha2(F.concat_ws("|", _col(seed), _col(i).cast("string"), _col(name)), 256)
    letter = F.char(F.lit(65) + _draw(h, 0) % DECOY_LETTERS)
    digits = [(_draw(h, j) % DECOY_DIGITS).cast("string") for j in (1, 2, 3)]
    return F.concat(letter, *digits)


def code_number(code: Column | str) -> Column:
    """A whole number for a phonetic code, for rows that travel or are compared often.

    Codes are equal exactly when their numbers are, since a code is '' or one
    character and three digits.  Null stays null.
    """
    c = _col(code)
    return F.when(c == "", F.lit(-1)).otherwise(F.ascii(c) * 1000 + F.substring(c, 2, 3).cast("int"))


def unsigned_fraction(c: Column | str, seed: int = 0) -> Column:
    """Hash of a value mapped to [0, 1), the same on every executor.

    Used for coordinated sampling: two tables keep the same IDs when they keep
    the IDs whose fraction is below one threshold.
    """
    h = F.xxhash64(_col(c), F.lit(seed))
    # Shift the signed 64-bit hash to [0, 2^64) and scale, in double precision.
    return (h.cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)


def code_tuple_key(cols) -> Column:
    """One string standing for a tuple of phonetic codes, for grouping and joins.

    A code is '' or exactly four characters (one character, three digits), so
    padding each to four with '#' (never a digit) and concatenating is
    injective.  Strings hash and compare far faster than arrays.
    """
    return F.concat(*[F.rpad(_col(c), 4, "#") for c in cols]) if cols else F.lit("")
