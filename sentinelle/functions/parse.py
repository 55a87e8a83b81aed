"""Column expressions that type the raw text fields of the source tables.

All of them are native Spark expressions: they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first layouts used by the source system.  Each part except the year may
# have one or two digits; the year always has four.
_DATE_TIME = {
    "-": r"^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}:\d{1,2}$",
    "/": r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$",
}
_DATE_ONLY = r"^\d{1,2}/\d{1,2}/\d{4}$"

# Text that converts to money: optional sign, digits, optional fraction and an
# optional exponent.  Commas, currency signs, spaces and 'NaN' do not convert.
_MONEY = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"
_INTEGER = r"^[+-]?\d+$"


def strip(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def blank_to_null(c: Column) -> Column:
    """Trim a key such as a username; an empty result becomes null."""
    t = strip(c)
    return F.when(t != "", t)


def parse_day_time(c: Column, sep: str = "-") -> Column:
    """Parse ``D-M-YYYY h:m:s`` (or with slashes) into a zone-less timestamp.

    The trimmed text must have exactly that shape and name a real calendar date
    and time; anything else (ISO order, date only, 30-02, year 0, 'None', empty) is null.
    """
    t = strip(c)
    parsed = F.try_to_timestamp(t, F.lit(f"d{sep}M{sep}yyyy H:m:s"))
    return F.when(t.rlike(_DATE_TIME[sep]) & (F.year(parsed) > 0), parsed.cast("timestamp_ntz"))


def parse_day(c: Column) -> Column:
    """Parse ``D/M/YYYY`` into a date; anything else, impossible days and year 0 included, is null."""
    t = strip(c)
    parsed = F.try_to_date(t, "d/M/yyyy")
    return F.when(t.rlike(_DATE_ONLY) & (F.year(parsed) > 0), parsed)


def parse_money(c: Column) -> Column:
    """Money text to ``decimal(18,2)``, rounded half away from zero to cents.

    Text outside the accepted shape or beyond the decimal range gives null.  Very
    large exponents are decided by their size, as no cast can write such numbers out.
    """
    t = strip(c)

    def digits(pattern: str) -> Column:
        return F.length(F.regexp_extract(t, pattern, 1)).cast("long")

    exponent = F.regexp_extract(t, r"[eE]([+-]?\d+)$", 1)
    far = F.when(exponent.startswith("-"), F.lit(-(10**12))).otherwise(F.lit(10**12))
    power = F.when(exponent == "", F.lit(0).cast("long")).otherwise(F.coalesce(exponent.try_cast("long"), far))
    nothing = ~t.rlike(r"^[+-]?[0.]*[1-9]") | (digits(r"^[+-]?(\d+)") + power < -2)
    too_large = power - digits(r"\.(\d+)") > 16
    return F.when(t.rlike(_MONEY), F.when(nothing, F.lit(0).cast("decimal(18,2)")).when(~too_large, t.try_cast("decimal(18,2)")))


def parse_int(c: Column) -> Column:
    """Integer text (optional sign, digits, surrounding spaces) to int; '12.0', 'n/a' give null."""
    t = strip(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))
