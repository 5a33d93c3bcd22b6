"""DuckDB SQL text for the column functions, used by reference SQL in tests.

DuckDB has SHA-256 but no Soundex, so the phonetic code is spelled out with
string functions.  ``phonetic_sql('x')`` is an expression over column ``x``
that gives the same code as :func:`veilink.functions.phonetic_code`.
"""

from __future__ import annotations

# Soundex digit of each letter A..Z, with 7 marking H and W (removed after
# the first character).
SOUNDEX_DIGITS = "01230127022455012623017202"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def upper_sql(e: str) -> str:
    return f"upper(replace({e}, 'ß', 'SS'))"


def _digits(e: str) -> str:
    return f"translate(regexp_replace({upper_sql(e)}, '[^A-Z]', 'A', 'g'), '{ALPHABET}', '{SOUNDEX_DIGITS}')"


def phonetic_sql(e: str) -> str:
    d = _digits(e)
    collapsed = (
        f"regexp_replace(left({d}, 1) || replace(substr({d}, 2), '7', ''), "
        r"'(1)1+|(2)2+|(3)3+|(4)4+|(5)5+|(6)6+', '\1\2\3\4\5\6', 'g')"
    )
    return (
        f"(CASE WHEN {e} = '' THEN '' ELSE left({upper_sql(e)}, 1) || "
        f"left(replace(substr({collapsed}, 2), '0', '') || '000', 3) END)"
    )


def encoded_sql(e: str) -> str:
    return f"sha256({phonetic_sql(e)})"


def decoy_sql(seed: str, i: str, col: str) -> str:
    """Decoy code for seed, row number and attribute name (SQL expressions)."""

    def draw(j: int) -> str:
        return f"CAST('0x' || substr(sha256(concat_ws('|', {seed}, CAST({i} AS VARCHAR), {col})), {1 + 8 * j}, 8) AS BIGINT)"

    return f"(chr(CAST(65 + {draw(0)} % 25 AS INT)) || ({draw(1)} % 6) || ({draw(2)} % 6) || ({draw(3)} % 6))"


def complete_sql(cols) -> str:
    """SQL condition: none of ``cols`` is null."""
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)
