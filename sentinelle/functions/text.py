"""Text expressions used by the features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more Unicode letters, numbers or underscores.
# Written with Unicode classes so accented words such as 'accès' stay whole.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(text: Column) -> Column:
    """Lower-case the text and return its tokens in order; null text gives []."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def escape_value(c: Column) -> Column:
    """Escape a value for a one-line field: backslash becomes \\\\ and a line break \\n."""
    # Java regex and replacement strings: a doubled backslash stands for one.
    step = F.regexp_replace(c, r"\\", r"\\\\")
    return F.regexp_replace(step, r"\r\n|\n|\r", r"\\n")
