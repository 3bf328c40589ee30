import glob
import os
import time

from pyspark.sql import functions as F

from traction.llm import groups


def shuffle_files(spark):
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")
    return set(glob.glob(f"{folder}/blockmgr-*/*/shuffle_*.data"))


def test_a_stored_step_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(groups.DROP_SHUFFLES)
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).agg(F.count("*").alias("n"))
    assert counts.count() == 100
    plain = shuffle_files(spark) - before
    assert plain
    stored = groups.cut(counts)
    for _ in range(50):
        if not shuffle_files(spark) - before - plain:
            break
        time.sleep(0.2)
    assert not shuffle_files(spark) - before - plain
    assert {r.n for r in stored.collect()} == {100} and stored.count() == counts.count() == 100
    assert spark.conf.get(groups.DROP_SHUFFLES) == setting
