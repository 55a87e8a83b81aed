"""Source lines around each error: snippets and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RADIUS = 5


def source_lines(source_files: DataFrame) -> DataFrame:
    """(file, line_no, code): one row per line of each stored file, numbered from 1.

    Lines end at \\n or \\r\\n; a final line break does not start a new line.
    """
    body = F.regexp_replace(F.col("content"), r"\r?\n\z", "")
    return source_files.select(
        F.col("path").alias("file"), F.posexplode(F.split(body, r"\r?\n")).alias("pos", "code")
    ).select("file", (F.col("pos") + 1).cast("int").alias("line_no"), "code")


def snippets(locations: DataFrame, lines: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(file, line, snippet) for distinct (file, line) locations that have a line in range.

    Each location asks for the 2 x radius + 1 line numbers around it, matched to
    the stored lines by an equi-join on (file, line_no); the found lines are put
    back in order and joined with \\n.
    """
    wanted = (
        locations.select("file", "line").where(F.col("file").isNotNull() & F.col("line").isNotNull()).distinct()
        .select("file", "line", F.explode(F.sequence(F.col("line").cast("long") - radius, F.col("line").cast("long") + radius)).alias("line_no"))
    )
    found = wanted.join(lines, ["file", "line_no"], "inner")
    return found.groupBy("file", "line").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("line_no", "code"))), lambda s: s["code"]),
            "\n",
        ).alias("snippet")
    )


def error_context_snippets(errors: DataFrame, source_files: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(error_id, file, line, snippet); the snippet is '' when nothing is found."""
    snips = snippets(errors, source_lines(source_files), radius)
    return (
        errors.select("error_id", "file", "line")
        .join(snips, ["file", "line"], "left")
        .select("error_id", "file", "line", F.coalesce("snippet", F.lit("")).alias("snippet"))
    )


def error_hotspots(errors: DataFrame, source_files: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(file, line, errors, users, snippet) per distinct error location with a file."""
    located = errors.where(F.col("file").isNotNull())
    counts = located.groupBy("file", "line").agg(
        F.count(F.lit(1)).alias("errors"), F.countDistinct("username").alias("users")
    )
    snips = snippets(located, source_lines(source_files), radius)
    return counts.join(snips, ["file", "line"], "left").select(
        "file", "line", "errors", "users", F.coalesce("snippet", F.lit("")).alias("snippet")
    )
