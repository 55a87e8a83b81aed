"""Text exports made of labelled-line records ("Label: value" lines, each record
ended by a line of 23 hyphens).

Parsing works on a column of bodies, one export per row, entirely with native
array functions, so exports are parsed in parallel and no body is ever split
across tasks or gathered on the driver.  Writing formats each typed row as one
record and writes one folder of text files per source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import strip
from ..functions.text import escape_value

SEPARATOR = "-" * 23
# A separator line: 23 hyphens with optional surrounding blanks.  (?d) makes \n
# the only line terminator, (?m) lets ^ and $ match at every line.
_SEPARATOR_LINE = r"(?md)^[ \t\f\x0B\r]*-{23}[ \t\f\x0B\r]*$"

# Labels per source, in record order, with the typed column each one holds.
BLOCK_LABELS: dict[str, list[tuple[str, str]]] = {
    "errors": [("UserID", "error_id"), ("Fichier", "file"), ("Erreur", "message"), ("Date", "ts"),
               ("Utilisateur", "username"), ("Ligne", "line")],
    "requests": [("UserID", "request_id"), ("Requête", "text"), ("Date", "ts"), ("Utilisateur", "username")],
    "activity": [("UserID", "activity_id"), ("Activité", "activity"), ("Date", "ts"),
                 ("Utilisateur", "username"), ("Adresse IP", "ip")],
    "invoices": [("ID", "invoice_id"), ("Service", "service"), ("Date", "ts"), ("Utilisateur", "username"),
                 ("Total de la facture", "total")],
    "expenses": [("ID", "expense_id"), ("Date", "spent_on"), ("Catégorie", "category"),
                 ("Fournisseur", "supplier"), ("Dépenses", "description"), ("Montant", "amount")],
    "users": [("UserID", "user_id"), ("Username", "username"), ("Nom", "full_name"), ("Courriel", "email"),
              ("Téléphone", "phone"), ("Adresse", "address"), ("Province", "province"), ("Accès", "access_level")],
}
# The fields that records of each source are restored with.
EXPORT_FIELDS: dict[str, list[str]] = {
    "errors": ["UserID", "Fichier", "Erreur", "Date", "Utilisateur", "Ligne"],
    "requests": ["UserID", "Requête", "Date", "Utilisateur"],
    "activity": ["UserID", "Utilisateur", "Activité", "Date", "Adresse IP"],
    "invoices": ["ID", "Service", "Date", "Utilisateur", "Total de la facture"],
    "expenses": ["ID", "Date", "Catégorie", "Fournisseur", "Dépenses", "Montant"],
    "users": ["UserID", "Username", "Nom", "Courriel", "Téléphone", "Adresse", "Province", "Accès"],
}
RECORD_ID = {"errors": "error_id", "requests": "request_id", "activity": "activity_id",
             "invoices": "invoice_id", "expenses": "expense_id", "users": "user_id"}
DATE_FORMATS = {"errors": "dd-MM-yyyy HH:mm:ss", "requests": "dd-MM-yyyy HH:mm:ss",
                "activity": "dd/MM/yyyy HH:mm:ss", "invoices": "dd/MM/yyyy HH:mm:ss", "expenses": "dd/MM/yyyy"}


def parse_records(exports: DataFrame, body_col: str = "body", keys: tuple[str, ...] = ("export_id", "source")) -> DataFrame:
    """(keys..., record_no, entries): one row per kept record, with an array of its fields and their values.

    A record is the text between two separator lines.  Each line holding a colon
    splits at its first colon into field and value, both trimmed; lines without
    a colon are ignored and the last value of a repeated field wins.  Records
    without any field, and text after the last separator, are dropped.
    """
    body = F.regexp_replace(F.col(body_col), r"\r\n", "\n")
    blocks = F.split(body, _SEPARATOR_LINE)
    closed = F.slice(blocks, 1, F.greatest(F.size(blocks) - 1, F.lit(0)))

    def fields(block: Column) -> Column:
        lines = F.filter(F.split(block, "\n"), lambda ln: F.instr(ln, ":") > 0)
        return F.transform(lines, lambda ln: F.struct(
            strip(F.substring_index(ln, ":", 1)).alias("field"),
            strip(F.substring(ln, F.instr(ln, ":") + 1, F.length(ln))).alias("value"),
        ))

    records = F.filter(F.transform(closed, fields), lambda r: F.size(r) > 0)
    exploded = exports.select(*keys, F.posexplode(records).alias("pos", "entries"))
    last_wins = F.filter(
        F.col("entries"),
        lambda e, i: ~F.exists(F.slice(F.col("entries"), i + 2, F.size(F.col("entries"))),
                               lambda later: later["field"] == e["field"]),
    )
    return exploded.select(*keys, (F.col("pos") + 1).cast("int").alias("record_no"), last_wins.alias("entries"))


def parse_bodies(exports: DataFrame, body_col: str = "body", keys: tuple[str, ...] = ("export_id", "source")) -> DataFrame:
    """(keys..., record_no, field, value): one row per field of every record of ``parse_records``."""
    return parse_records(exports, body_col, keys).select(*keys, "record_no", F.explode("entries").alias("e")).select(*keys, "record_no", F.col("e.field").alias("field"), F.col("e.value").alias("value"))


def restore_records(exports: DataFrame) -> DataFrame:
    """(export_id, source, record_no, cells): each record of a known source, with the values of ``EXPORT_FIELDS`` in order.

    A missing field gives null and other fields are left out.  Records stay where
    they are parsed, so nothing is shuffled.
    """
    records = parse_records(exports.where(F.col("source").isin(*EXPORT_FIELDS)))
    values = F.map_from_entries("entries")
    cells = F.lit(None).cast("array<string>")
    for source, fields in EXPORT_FIELDS.items():
        cells = F.when(F.col("source") == source, F.array(*(F.try_element_at(values, F.lit(f)) for f in fields))).otherwise(cells)
    return records.select("export_id", "source", "record_no", cells.alias("cells"))


def named_fields(restored: DataFrame, source: str) -> DataFrame:
    """The restored records of one source, each field in a column of its name."""
    cells = [F.col("cells")[i].alias(field) for i, field in enumerate(EXPORT_FIELDS[source])]
    return restored.where(F.col("source") == source).select("export_id", "record_no", *cells)


def _render(source: str, column: str, dtype: str) -> Column:
    c = F.col(column)
    if column in ("ts", "spent_on"):
        text = F.date_format(c, DATE_FORMATS[source])
    elif dtype.startswith("decimal"):
        text = c.cast("decimal(38,2)").cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(escape_value(text), F.lit(""))


def format_blocks(source: str, typed: DataFrame) -> DataFrame:
    """(source, record_id, block) for every row of one typed table."""
    dtypes = dict(typed.dtypes)
    parts = []
    for label, column in BLOCK_LABELS[source]:
        parts += [F.lit(f"{label}: "), _render(source, column, dtypes[column]), F.lit("\n")]
    block = F.concat(*parts, F.lit("\n" + SEPARATOR + "\n"))
    return typed.select(F.lit(source).alias("source"), F.col(RECORD_ID[source]).cast("string").alias("record_id"),
                        block.alias("block"))


def format_all(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [format_blocks(s, df) for s, df in tables.items()])


def write_blocks(blocks: DataFrame, path: str) -> None:
    """Write one folder of UTF-8 text files per source (``<path>/source=<name>/``).

    Each source is written by itself, so no task has to sort its records by source.
    """
    for source in BLOCK_LABELS:
        blocks.where(F.col("source") == source).select(F.regexp_replace("block", r"\n$", "").alias("value")).write.mode(
            "overwrite").text(f"{path}/source={source}")


def read_block_files(spark: SparkSession, path: str) -> DataFrame:
    """(export_id, file, source, body) for block files written by ``write_blocks``: one row per record.

    Records end at their separator line, where Spark may also cut a file, so many
    tasks read one large file and none holds more than a record.  ``export_id`` tells records apart.
    """
    end = f"\n{SEPARATOR}\n"
    df = spark.read.text(path, lineSep=end)
    return df.select(F.monotonically_increasing_id().alias("export_id"), F.input_file_name().alias("file"), "source", F.concat("value", F.lit(end)).alias("body"))


def records_to_columns(fields: DataFrame, labels: list[tuple[str, str]],
                       keys: tuple[str, ...] = ("export_id", "record_no")) -> DataFrame:
    """One row per record with one column per label, in order; a missing label is null.

    ``labels`` pairs each field label with its output column name; fields not
    listed are left out.  The pivot values are given, so Spark needs no pass to
    discover them.
    """
    wanted = [label for label, _ in labels]
    pivoted = fields.where(F.col("field").isin(wanted)).groupBy(*keys).pivot("field", wanted).agg(
        F.first("value"))
    return pivoted.select(*keys, *[F.col(f"`{label}`").alias(name) for label, name in labels])
