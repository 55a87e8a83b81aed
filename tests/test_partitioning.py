"""Results do not depend on how many partitions the shuffles use."""

import pytest
from pyspark.sql import functions as F

from sentinelle import jobs
from sentinelle.operators.tfidf import term_counts
from sentinelle.session import PARTITION_SIZE, configure

from .compare import multiset


@pytest.mark.parametrize("name", ["request_error_trend", "tfidf_vocabulary", "user_index", "access_activity_impact",
                                  "error_context_snippets", "daily_operations_summary"])
def test_same_rows_with_other_partition_counts(spark, data_dir, name):
    root = str(data_dir / "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = multiset(getattr(jobs, name)(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = multiset(getattr(jobs, name)(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_large_shuffles_get_more_partitions(spark):
    """A task's share of the term counts does not grow with the table."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        spark.conf.set(size, "1m")
        configure(spark)
        tokens = spark.range(400_000).select("id", F.array(F.sha1(F.col("id").cast("string"))).alias("tokens"))
        assert term_counts(tokens, "id").rdd.getNumPartitions() > 4
    finally:
        spark.conf.unset(size)
        spark.conf.set("spark.sql.shuffle.partitions", before)
        configure(spark)


def test_merged_partitions_stay_small(spark):
    """Partitions are merged up to a few megabytes, also where there are fewer cores than that gives."""
    first = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    before = spark.conf.get(PARTITION_SIZE, None)
    try:
        spark.conf.unset(PARTITION_SIZE)
        spark.conf.set(first, "false")
        configure(spark)
        tokens = spark.range(600_000).select("id", F.array(F.sha1(F.col("id").cast("string"))).alias("tokens"))
        assert term_counts(tokens, "id").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset(first)
        if before:
            spark.conf.set(PARTITION_SIZE, before)


def test_documents_are_shuffled_before_they_are_split_into_terms(spark):
    tokens = spark.range(10).select("id", F.array(F.lit("a"), F.lit("b")).alias("tokens"))
    plan = term_counts(tokens, "id")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("RepartitionByExpression")
