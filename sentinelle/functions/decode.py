"""Lookups and compositions applied to whole columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Billing service codes and the service names they stand for.
SERVICE_CODES = {
    "AD": "Web Design",
    "AH": "Hébergement Web",
    "AM": "Marketing en ligne",
}

# Province spellings the account form stores, and their two-letter codes.
PROVINCE_CODES = {
    "Québec": "QC",
    "Quebec": "QC",
    "Ontario": "ON",
    "Georgia": "GA",
    "France": "FR",
}

# Levels reported by the impact tables; every other value is grouped as 'other'.
SERVICE_LEVELS = ("Hébergement Web", "Marketing en ligne", "Web Design")
EXPENSE_LEVELS = ("Deplacement", "Equipement", "Nourriture", "Services")
ACCESS_LEVELS = ("201105", "Membre", "admin", "isens", "limited", "membre")
OTHER = "other"


def _lookup(c: Column, table: dict[str, str]) -> Column:
    out = c
    for key, value in reversed(list(table.items())):
        out = F.when(c == F.lit(key), F.lit(value)).otherwise(out)
    return out


def decode_service(c: Column) -> Column:
    """Exact code to service name; any other value (and null) is kept as stored."""
    return _lookup(c, SERVICE_CODES)


def normalize_province(c: Column) -> Column:
    """Exact spelling to province code; other spellings stay as stored."""
    return _lookup(c, PROVINCE_CODES)


def join_words(*parts: Column) -> Column:
    """Join the non-null parts with single spaces; null when every part is null."""
    present = parts[0].isNotNull()
    for p in parts[1:]:
        present = present | p.isNotNull()
    return F.when(present, F.concat_ws(" ", *parts))


def level_group(c: Column, levels: Sequence[str], other: str = OTHER) -> Column:
    """The value when it is one of ``levels`` (exact match), else ``other``; null is ``other``."""
    return F.when(c.isin(list(levels)), c).otherwise(F.lit(other))


def indicator_columns(c: Column, prefix: str, levels: Sequence[str]) -> list[Column]:
    """One never-null boolean per level, true exactly when ``c`` equals it."""
    return [F.coalesce(c == F.lit(level), F.lit(False)).alias(f"{prefix}_{slug(level)}") for level in levels]


def slug(text: str) -> str:
    """Lower-case ASCII column suffix for a level name ('Hébergement Web' -> 'hebergement_web')."""
    import unicodedata

    ascii_text = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode()
    return "_".join(part for part in "".join(ch.lower() if ch.isalnum() else " " for ch in ascii_text).split())
