"""Extreme values, and tables that must outlast a later or failed run."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from sentinelle import jobs
from sentinelle.functions.parse import parse_day, parse_day_time
from sentinelle.operators import context
from sentinelle.sources.store import Warehouse, read_if_written


def test_snippets_of_the_largest_line_number(spark):
    errors = spark.createDataFrame([(1, "a.py", 2147483647, "u"), (2, "a.py", 1, "u")], "error_id long, file string, line int, username string")
    files = spark.createDataFrame([("a.py", "one\ntwo")], "path string, content string")
    assert {r["error_id"]: r["snippet"] for r in context.error_context_snippets(errors, files).collect()} == {1: "", 2: "one\ntwo"}
    assert context.error_hotspots(errors, files).count() == 2


def test_year_zero_is_no_date(spark):
    row = spark.range(1).select(parse_day_time(F.lit("01-01-0000 00:00:00")), parse_day(F.lit("01/01/0000")), parse_day(F.lit("01/01/0001"))).first()
    assert (row[0], row[1]) == (None, None) and row[2].year == 1


def test_high_risk_requests_rank_by_unrounded_values(spark, data_dir):
    root = str(data_dir / "sf0.001")
    scores = jobs.score_incoming_requests(spark, root).where("status = 'ok'").collect()
    best = sorted(scores, key=lambda r: (-r["p_error"], -r["mean_rate"], r["request_id"]))[:100]
    found = jobs.high_risk_requests(spark, root).orderBy("rank").collect()
    assert [r["p_error"] for r in found] == pytest.approx([r["p_error"] for r in best], abs=1e-12)
    assert all((a["p_error"], a["mean_rate"]) >= (b["p_error"], b["mean_rate"]) for a, b in zip(found, found[1:]))


def test_only_a_missing_path_counts_as_not_written(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_text("not a table")
    with pytest.raises(Py4JJavaError):
        read_if_written(spark, str(tmp_path / "broken"))


def test_parsed_logs_are_written(spark, data_dir):
    root = str(data_dir / "sf0.001")
    assert jobs.parse_block_logs(spark, root).count() == Warehouse.for_source(spark, root).read("parsed_logs").count() > 0


def test_scoring_failures_count_as_errors_of_their_day(spark, data_dir):
    root = str(data_dir / "sf0.01")
    failed = jobs._scores(spark, root).where("status != 'ok'").count()
    first = {tuple(r) for r in jobs.scoring_failure_feedback(spark, root).collect()}
    assert sum(n for _, _, n in first) == failed > 0
    assert {tuple(r) for r in jobs.scoring_failure_feedback(spark, root, datetime(2025, 1, 1)).collect()} == first
    assert sum(n for _, n, _ in first) == failed + jobs.typed_table(spark, root, "errors").count()
