"""Column expressions shared by all jobs."""

from veilink.functions.codes import (
    code_number,
    code_tuple_key,
    decoy_code,
    digest,
    encoded,
    is_ascii_digits,
    is_digest,
    packed_digest,
    phonetic_code,
    unpacked_digest,
    unsigned_fraction,
)

__all__ = [
    "code_number",
    "code_tuple_key",
    "decoy_code",
    "digest",
    "encoded",
    "is_ascii_digits",
    "is_digest",
    "packed_digest",
    "phonetic_code",
    "unpacked_digest",
    "unsigned_fraction",
]
