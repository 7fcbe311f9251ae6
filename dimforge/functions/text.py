"""Text rules: ZIP checks, flag lookups, first-match classification, hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quarantine reasons of the ZIP rule, in the order they are tested.
ZIP_NULL = "zip code is null"
ZIP_LENGTH = "zip code must be exactly 5 characters"
ZIP_DIGITS = "zip code must contain only digits"


def zip_reason(zip_code: Column) -> Column:
    """Reason a ZIP is rejected, or NULL when it is five ASCII digits.

    The first failing test wins: NULL; trimmed length not 5; untrimmed value
    not exactly five digits (so a padded five-digit value fails here).
    """
    return (F.when(zip_code.isNull(), F.lit(ZIP_NULL))
            .when(F.length(F.trim(zip_code)) != 5, F.lit(ZIP_LENGTH))
            .when(~zip_code.rlike(r"^[0-9]{5}\z"), F.lit(ZIP_DIGITS)))


def normalize_zip(zip_code: Column) -> Column:
    """Cut a value of five or more ASCII digits to its first five; leave any
    other value (ZIP+4 with a dash, padded, short, NULL) as it is."""
    return (F.when(zip_code.rlike(r"^[0-9]{5,}\z"), F.substring(F.trim(zip_code), 1, 5))
            .otherwise(zip_code))


def lookup_flag(source: Column, mapping: Sequence[tuple[str, int | None]]) -> Column:
    """Exact, case-sensitive lookup of ``source`` in a small flag map held as a
    map literal (a projection, no join).  NULL when unmapped."""
    entries = [(k, v) for k, v in mapping if k is not None]
    if not entries:
        return F.lit(None).cast("int")
    literal = F.create_map(*[x for k, v in entries
                             for x in (F.lit(k), F.lit(v).cast("int"))])
    return F.try_element_at(literal, source)


def first_match(label: Column, rules: Sequence[tuple[str, str]], default: str,
                fold_pattern: bool) -> Column:
    """First rule (in the given priority order) whose pattern occurs in the
    lower-cased label, as a LIKE pattern (``%`` and ``_`` are wildcards).

    NULL when the label is NULL or blank; ``default`` when no rule matches.
    With ``fold_pattern`` the pattern is lower-cased too.
    """
    lowered = F.lower(label)
    chain = None
    for pattern, value in rules:
        p = pattern.lower() if fold_pattern else pattern
        cond = lowered.like(f"%{p}%")
        chain = F.when(cond, F.lit(value)) if chain is None else chain.when(cond, F.lit(value))
    classified = F.lit(default) if chain is None else chain.otherwise(F.lit(default))
    return F.when(label.isNull() | (F.trim(label) == ""), F.lit(None).cast("string")) \
        .otherwise(classified)


def record_hash(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined by '|', NULL parts skipped."""
    return F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256)
