"""Reading numbers out of landed text.

Two regimes: *lenient* reads return NULL for anything that is not a plain
number; *strict* reads are used by staging checks to count the values that
would not take their declared type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesta.functions.text import col_of

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SLASH_DATE_TEXT = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


def lenient_integer(c, type_name: str = "bigint") -> Column:
    """Trimmed integer text as ``type_name``; anything else (or overflow) is NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_name))


def lenient_double(c) -> Column:
    """Trimmed plain decimal text ('.' separator, optional sign) as double, else NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def iso_date(c) -> Column:
    """``yyyy-MM-dd`` text as a date; other shapes and impossible dates are NULL."""
    t = col_of(c)
    return F.when(t.rlike(ISO_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def utc_month(df: DataFrame, column: str) -> Column:
    """``yyyy-MM`` in UTC of a timestamp; one without a time zone is taken to be in UTC."""
    at = F.col(column)
    if df.schema[column].dataType.typeName() == "timestamp":
        at = F.to_utc_timestamp(at, F.current_timezone())
    return F.date_format(at, "yyyy-MM")


def slash_date(c) -> Column:
    """``yyyy/MM/dd`` text as a date, NULL when it does not parse."""
    t = col_of(c)
    return F.when(t.rlike(SLASH_DATE_TEXT), F.try_to_date(t, "yyyy/MM/dd"))


def strict_reads(c, type_name: str) -> Column:
    """True when trimmed, non-empty text reads as ``type_name`` (NULL/empty give NULL)."""
    t = F.trim(col_of(c))
    if type_name in ("bigint", "int"):
        ok = t.rlike(INTEGER_TEXT) & t.try_cast(type_name).isNotNull()
    elif type_name == "double":
        ok = t.rlike(DECIMAL_TEXT)
    elif type_name == "date":
        ok = t.rlike(ISO_DATE_TEXT) & F.try_to_date(t, "yyyy-MM-dd").isNotNull()
    elif type_name == "date_slash":
        ok = t.rlike(SLASH_DATE_TEXT) & F.try_to_date(t, "yyyy/MM/dd").isNotNull()
    else:
        ok = F.lit(True)
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("boolean")).otherwise(ok)
