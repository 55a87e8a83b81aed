"""Approximate reports stay within their stated error of the exact values."""

from pyspark.sql import functions as F

from sentinelle import jobs


def test_daily_distinct_users_within_five_percent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    approx = {r["day"]: r["users_estimate"] for r in jobs.approx_daily_error_users(spark, root).collect()}
    errors = jobs.ingest_error_log(spark, root).where(F.col("username").isNotNull())
    exact = {r["day"]: r["n"] for r in errors.groupBy(F.to_date("ts").alias("day"))
             .agg(F.countDistinct("username").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(v >= 1 and abs(v - exact[d]) <= 0.05 * exact[d] for d, v in approx.items())


def test_rate_quantiles_within_rank_error(spark, data_dir):
    root = str(data_dir / "sf0.01")
    rates = sorted(r["rate"] for r in jobs.expected_errors(spark, root).collect())
    got = jobs.approx_rate_quantiles(spark, root).first()
    n = len(rates)
    assert got["n"] == n
    for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
        positions = [i + 1 for i, r in enumerate(rates) if r == got[name]]
        assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n
    assert got["p05"] <= got["p50"] <= got["p95"]
