"""Cleaning expressions for free text cells of the export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "no value" once trimmed and lower-cased.
EMAIL_NULL_TOKENS = ("", "n/a", "-")
QUOTE_NULL_TOKENS = ("n/a", "-", "tbd")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_name(c: str | Column) -> Column:
    """'Last, First' -> 'first last': split at the first comma, lower-case, collapse spaces, trim."""
    c = _col(c)
    comma = F.instr(c, ",")
    before = F.substring(c, F.lit(1), comma - 1)
    after = F.substring(c, comma + 1, F.length(c))
    swapped = F.when(comma > 0, F.concat_ws(" ", F.trim(after), F.trim(before))).otherwise(c)
    return F.trim(F.regexp_replace(F.lower(swapped), " +", " "))


def clean_email(c: str | Column) -> Column:
    """Trimmed lower-case email; NULL for empty text and null tokens."""
    v = F.trim(F.lower(_col(c)))
    return F.when(v.isin(*EMAIL_NULL_TOKENS), F.lit(None).cast("string")).otherwise(v)


def parse_money(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Money text ('$12,500', '12 500', '12500.00') as decimal; NULL if unparseable or negative."""
    stripped = F.regexp_replace(_col(c), "[$, ]", "")
    v = stripped.try_cast(f"decimal({precision},{scale})")
    return F.when(v >= 0, v)


def has_value_flag(c: str | Column, null_tokens=QUOTE_NULL_TOKENS) -> Column:
    """1 when the trimmed cell is non-empty and not a null token, else 0."""
    t = F.trim(_col(c))
    present = t.isNotNull() & (F.length(t) > 0) & ~F.lower(t).isin(*null_tokens)
    return F.when(present, F.lit(1)).otherwise(F.lit(0))
