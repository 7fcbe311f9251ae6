"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from dimforge.functions.numeric import (
    is_numeric, is_all_digits, round_text, half_up_ratio, half_up_mean, digits_to_int,
)
from dimforge.functions.text import (
    zip_reason, normalize_zip, first_match, record_hash, lookup_flag,
)

__all__ = [
    "is_numeric", "is_all_digits", "round_text", "half_up_ratio", "half_up_mean",
    "digits_to_int", "zip_reason", "normalize_zip", "first_match", "record_hash",
    "lookup_flag",
]
