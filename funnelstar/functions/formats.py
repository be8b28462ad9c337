"""Display strings for KPI tiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shown for a missing value.
DASH = "—"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _half_up_int(c: Column) -> Column:
    return F.round(c.cast("decimal(38,6)"), 0).cast("decimal(38,0)")


def count_text(c: str | Column) -> Column:
    """'1,234' (comma thousands)."""
    v = _col(c)
    return F.when(v.isNull(), F.lit(DASH)).otherwise(F.format_number(_half_up_int(v), 0))


def money_text(c: str | Column) -> Column:
    """'$1,578,350': whole dollars rounded half up, comma thousands."""
    v = _col(c)
    whole = _half_up_int(v)
    text = F.format_number(F.abs(whole), 0)
    signed = F.when(whole < 0, F.concat(F.lit("-$"), text)).otherwise(F.concat(F.lit("$"), text))
    return F.when(v.isNull(), F.lit(DASH)).otherwise(signed)


def percent_text(c: str | Column) -> Column:
    """Ratio 0..1 as '53.6%' (one decimal, half up)."""
    v = _col(c)
    pct = F.round((v * 100).cast("decimal(38,6)"), 1)
    return F.when(v.isNull(), F.lit(DASH)).otherwise(F.concat(F.format_number(pct, 1), F.lit("%")))


def csv_field(text: str | Column) -> Column:
    """A field of a CSV record: quoted only if it holds a comma, quote or line break; NULL is empty."""
    c = F.col(text) if isinstance(text, str) else text
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(c.rlike('[,"\\r\\n]'), quoted).otherwise(c), F.lit(""))
