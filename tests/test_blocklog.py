"""Labelled-line exports: tolerant parsing and the write/read round trip."""

import pytest
from pyspark.sql import functions as F

from sentinelle import jobs
from sentinelle.sources import blocklog
from sentinelle.sources.store import Warehouse

SEP = "-" * 23

# A made-up export exercising the tolerated defects.
BODY = (
    "UserID: 1\nRequête: a: b\nDate: x\nDate:  y \nno colon here\n\n" + SEP + "\n"
    + "  " + SEP + "  \r\n"
    + "UserID: 2\r\n  Nom :  Ana \r\nCode snippet:\r\n    print('x')\r\n" + SEP + "\r\n"
    + "UserID: 3\nunterminated: yes"
)


def test_parse_tolerates_malformed_lines(spark):
    df = spark.createDataFrame([(7, "requests", BODY)], "export_id long, source string, body string")
    got = sorted(tuple(r) for r in blocklog.parse_bodies(df).collect())
    assert got == [
        (7, "requests", 1, "Date", "y"),
        (7, "requests", 1, "Requête", "a: b"),
        (7, "requests", 1, "UserID", "1"),
        (7, "requests", 2, "Code snippet", ""),
        (7, "requests", 2, "Nom", "Ana"),
        (7, "requests", 2, "UserID", "2"),
    ]


def test_export_reads_back(spark, data_dir):
    root = str(data_dir / "odd")
    blocks = jobs.export_block_logs(spark, root)
    wh = Warehouse.for_source(spark, root)
    files = blocklog.read_block_files(spark, f"{wh.root}/block_text")
    parsed = blocklog.parse_bodies(files)
    # One record per exported row, for every source.
    per_source = {r["source"]: r["n"] for r in blocks.groupBy("source").agg(F.count("*").alias("n")).collect()}
    read_back = {
        r["source"]: r["n"]
        for r in parsed.where(F.col("field").isin("UserID", "ID")).groupBy("source").agg(F.count("*").alias("n")).collect()
    }
    assert read_back == per_source
    # Request texts come back escaped, one line each, and trimmed.
    texts = parsed.where((F.col("source") == "requests") & (F.col("field") == "Requête"))
    ids = parsed.where((F.col("source") == "requests") & (F.col("field") == "UserID"))
    back = texts.alias("t").join(ids.alias("i"), ["export_id", "record_no"]).select(
        F.col("i.value").cast("long").alias("request_id"), F.col("t.value").alias("text"))
    requests = jobs.ingest_request_log(spark, root)
    from sentinelle.functions.parse import strip
    from sentinelle.functions.text import escape_value

    expected = requests.select("request_id", F.coalesce(strip(escape_value(F.col("text"))), F.lit("")).alias("text"))
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def _parse_by_hand(body: str):
    """Straightforward line-by-line reading of one export, for comparison."""
    records, current = [], {}
    lines = body.replace("\r\n", "\n").split("\n")
    for line in lines:
        if line.strip() == SEP:
            if current:
                records.append(current)
            current = {}
        elif ":" in line:
            key, value = line.split(":", 1)
            current[key.strip()] = value.strip()
    return records


def test_parse_matches_line_by_line_reading(spark, data_dir):
    exports = spark.read.parquet(str(data_dir / "sf0.01" / "log_exports.parquet"))
    expected = []
    for row in exports.select("export_id", "source", "body").collect():
        for no, rec in enumerate(_parse_by_hand(row["body"]), start=1):
            expected += [(row["export_id"], row["source"], no, k, v) for k, v in rec.items()]
    got = [tuple(r) for r in blocklog.parse_bodies(exports).collect()]
    assert sorted(got) == sorted(expected)


def test_records_become_columns(spark):
    df = spark.createDataFrame([(7, "requests", BODY)], "export_id long, source string, body string")
    cols = blocklog.records_to_columns(blocklog.parse_bodies(df), [("UserID", "request_id"), ("Date", "ts"), ("Nom", "name")])
    got = sorted(tuple(r) for r in cols.collect())
    assert got == [(7, 1, "1", "y", None), (7, 2, "2", None, "Ana")]


@pytest.mark.parametrize("size", ["64", "100m"])
def test_block_files_are_read_in_parts(spark, tmp_path, size):
    rows = [(i, "a.py", f"lost {i}\n{SEP}\nin: line", None, "léa", i) for i in range(300)]
    errors = spark.createDataFrame(rows, "error_id long, file string, message string, ts timestamp_ntz, username string, line int")
    blocklog.write_blocks(blocklog.format_blocks("errors", errors).coalesce(1), str(tmp_path / "text"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        records = blocklog.parse_records(blocklog.read_block_files(spark, str(tmp_path / "text")))
        found = sorted((int(v["UserID"]), v["Utilisateur"], v["Ligne"]) for v in (dict(map(tuple, r["entries"])) for r in records.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == [(i, "léa", str(i)) for i in range(300)]
