"""Streaming jobs give the batch results, across stops and restarts."""

import tempfile

from sentinelle import jobs
from sentinelle.sources.readers import read_table
from sentinelle.streaming import jobs as stream_jobs

from .compare import multiset


def _split_copy(spark, src_root, names, parts):
    """Copy tables into a new folder as ``parts`` files each; returns (root, writer of remaining parts)."""
    root = tempfile.mkdtemp(prefix="sentinelle-stream-")
    frames = {n: read_table(spark, src_root, n) for n in names}

    def write(part):
        for n, df in frames.items():
            key = df.columns[0]
            df.where(f"{key} % {parts} = {part}").coalesce(1).write.mode("append").parquet(f"{root}/{n}.parquet")

    return root, write


def test_error_log_stream_resumes_without_duplicates(spark, data_dir):
    src = str(data_dir / "odd")
    root, write = _split_copy(spark, src, ["error_log", "request_log"], 3)
    write(0)
    write(1)
    first = stream_jobs.ingest_error_log_stream(spark, root, max_files=1).count()
    write(2)
    # Rerunning resumes from the checkpoint and only reads the new file.
    final = stream_jobs.ingest_error_log_stream(spark, root, max_files=1)
    batch = jobs.ingest_error_log(spark, src)
    assert first < final.count()
    assert multiset(final.collect()) == multiset(batch.collect())
    assert stream_jobs.ingest_error_log_stream(spark, root).count() == batch.count()


def test_aggregating_streams_match_batch(spark, data_dir):
    src = str(data_dir / "odd")
    root, write = _split_copy(spark, src, ["error_log", "request_log"], 2)
    write(0)
    stream_jobs.request_error_trend_stream(spark, root, max_files=1).count()
    stream_jobs.daily_error_counts_stream(spark, root, max_files=1).count()
    write(1)
    trend = stream_jobs.request_error_trend_stream(spark, root, max_files=1)
    assert multiset(trend.collect()) == multiset(jobs.request_error_trend(spark, src).collect())
    days = stream_jobs.daily_error_counts_stream(spark, root, max_files=1)
    errors = jobs.ingest_error_log(spark, src)
    expected = errors.groupBy(errors.ts.cast("date").alias("day")).count()
    assert multiset(days.collect()) == multiset(expected.collect())
    users = stream_jobs.error_users_stream(spark, root)
    assert {r[0] for r in users.collect()} == {r[0] for r in jobs.error_users(spark, src).collect()}


def test_activity_trend_stream_matches_batch_after_a_restart(spark, data_dir):
    src = str(data_dir / "odd")
    root, write = _split_copy(spark, src, ["error_log", "activity_log"], 2)
    write(0)
    stream_jobs.activity_error_trend_stream(spark, root, max_files=1).count()
    write(1)
    trend = stream_jobs.activity_error_trend_stream(spark, root, max_files=1)
    assert multiset(trend.collect()) == multiset(jobs.activity_error_trend(spark, src).collect())
