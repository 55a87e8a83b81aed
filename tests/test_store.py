"""Tables published together are read together, and a failed publish changes nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from sentinelle.sources.store import Warehouse


def test_failed_publish_keeps_previous_version(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="sentinelle-store-"))
    first = wh.publish({"a": spark.range(3), "b": spark.range(5)})
    assert wh.read("a").count() == 3 and wh.latest_run("b") == first
    broken = spark.range(1).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception):
        wh.publish({"a": spark.range(10), "b": broken})
    assert wh.latest_run("a") == first and wh.latest_run("b") == first
    assert wh.read("a").count() == 3
    second = wh.publish({"a": spark.range(4)})
    assert wh.read("a").count() == 4 and wh.read("a", first).count() == 3 and second > first
    with pytest.raises(FileNotFoundError):
        wh.read("missing")
