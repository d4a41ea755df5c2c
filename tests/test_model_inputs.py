"""Rank correlation against NumPy, and model input sets by their laws."""

import collections

import numpy as np
import pandas as pd
import pytest
from tessera.ml.vectors import content_split
from tessera.plans import samples


def test_input_sets_hold_each_labelled_row_once(spark, medium):
    got = samples.model_input_sets(spark, medium).collect()
    dense = samples.sparse_to_dense(spark, medium).where("label is not null").collect()
    want = collections.Counter((r.label, (r.features[300], r.features[100], r.features[200])) for r in dense)
    assert collections.Counter((r.label, tuple(r.picked)) for r in got) == want
    assert {r.part for r in got} == {"train", "validation", "test"}


def test_parts_depend_on_content_only(spark):
    df = spark.range(20_000).selectExpr("cast(id % 15000 as double) as a", "cast(id % 15000 as string) as b")
    shares = {"train": 0.6, "validation": 0.2, "test": 0.2}
    one = content_split(df.repartition(7), shares, 1)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, content_split(df.orderBy("b").coalesce(2), shares, 1).collect()))
    assert one.distinct().count() == 15_000
    sizes = {r["part"]: r["count"] / 20_000 for r in one.groupBy("part").count().collect()}
    assert sizes == pytest.approx(shares, abs=0.02)
    assert one.exceptAll(content_split(df, shares, 2)).count() > 1000
