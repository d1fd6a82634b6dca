import pytest
from pyspark.sql import functions as F

from gaugeline.operators.changes import flag_changes, keep_changes
from gaugeline.sources.tables import read_table

from .brute import changes


@pytest.mark.parametrize("span", [1 << 20, 7, 1])
def test_changes_match_sequential_rule(spark, sf001, span):
    samples = read_table(spark, sf001, "device_sample")
    got = sorted(r["seq"] for r in keep_changes(samples, span=span).select("seq").collect())
    expected = changes([(r["seq"], r["device_id"], r["value"]) for r in samples.collect()])
    assert got == sorted(expected)


def test_changes_golden(spark):
    # 5, 5, 7, 5 keeps 5, 7, 5; nulls equal each other and differ from numbers.
    rows = [(1, 1, 5.0), (2, 1, 5.0), (3, 1, 7.0), (4, 1, 5.0),
            (5, 2, None), (6, 2, None), (7, 2, 1.0), (8, 2, None)]
    df = spark.createDataFrame(rows, "seq long, device_id long, value double")
    kept = sorted(r["seq"] for r in keep_changes(df, span=3).collect())
    assert kept == [1, 3, 4, 5, 7, 8]


def test_changes_survive_repartitioning(spark, sf001):
    samples = read_table(spark, sf001, "device_sample")
    a = flag_changes(samples).where("changed").select("seq")
    b = flag_changes(samples.repartition(13)).where("changed").select("seq")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
