"""Threshold chains over blocks equal one pass over each key's rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.operators.chains import successors, threshold_firings
from rivulet.operators.ordered import Blocks, block_size_for


def one_by_one(rows, threshold):
    references, fired = {}, []
    for key, seq, value in sorted(rows, key=lambda r: r[1]):
        if key not in references or value - references[key] > threshold:
            if key in references:
                fired.append((key, seq, value))
            references[key] = value
    return sorted(fired)


def test_successors():
    draw = np.random.default_rng(1)
    for _ in range(50):
        values = draw.integers(0, 30, 40).astype(float)
        want = [next((j for j in range(i + 1, 40) if values[j] - values[i] > 7), 40) for i in range(40)]
        assert successors(values, 7).tolist() == want


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_blocks_do_not_matter(spark, width):
    draw = random.Random(width)
    # Made-up readings: rising on the whole, with jumps back; one key has most of the rows.
    rows = [(draw.choice([1, 1, 1, 1, 2]), i, i * 3.0 + draw.randint(-60, 60)) for i in range(400)] + [(3, 900, 5.0)]
    table = spark.createDataFrame(rows, "car long, seq long, metres double").withColumn("other", F.lit("x"))
    found = threshold_firings(table, "car", "seq", "metres", 50, Blocks("seq", width))
    assert found.columns == table.columns
    assert sorted(tuple(r)[:3] for r in found.collect()) == one_by_one(rows, 50)


def test_one_wrong_date_does_not_widen_the_blocks(spark):
    busy = spark.range(1_700_000_000_000, 1_700_000_100_000, 10).withColumnRenamed("id", "ts")
    wrong = busy.unionAll(spark.createDataFrame([(0,)], "ts long"))
    size = block_size_for(wrong, "ts", max_rows=1000, spread=False)
    assert wrong.groupBy(F.floor(F.col("ts") / size)).count().agg(F.max("count")).first()[0] <= 1100
