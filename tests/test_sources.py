"""Readers, writers, SQL functions and partition operators on small made-up rows."""

import tempfile

import pandas as pd
from pyspark.ml.linalg import Vectors

from tessera.functions.sql import register_functions
from tessera.operators.partitions import colocate, fewer_partitions, map_batches
from tessera.sources import files
from tessera.sources.catalog import catalog_listing, publish_global_view, replace_table


def test_sql_functions_unpack_fields(spark):
    register_functions(spark)
    row = spark.sql("SELECT packed_name(' ann , 19 ,F') n, packed_age(' ann , 19 ,F') a, packed_sex('bo,x') s, "
                    "whole_number(' 42 ') w, to_double(3) d").first()
    assert tuple(row) == ("ann", 19, None, 42, 3.0)


def test_text_and_sequence_round_trips(spark):
    base = tempfile.mkdtemp(prefix="tessera-io-")
    pairs = spark.createDataFrame([("a", 1), ("b,c", 2), ("(x)", 3)], "word string, count bigint")
    files.write_sequence_file(pairs, f"{base}/seq")
    back = files.read_sequence_file(spark, f"{base}/seq", "word string, count bigint")
    assert sorted(map(tuple, back.collect())) == [("(x)", 3), ("a", 1), ("b,c", 2)]
    files.write_text(pairs.selectExpr("concat(word, ':', count) AS value"), f"{base}/txt")
    assert sorted(r[0] for r in files.read_text(spark, f"{base}/txt").collect()) == ["(x):3", "a:1", "b,c:2"]


def test_json_and_libsvm_readers(spark):
    base = tempfile.mkdtemp(prefix="tessera-io-")
    # made-up people records; the second line is deliberately cut short
    with open(f"{base}/p.json", "w") as f:
        f.write('{"id": 1, "userInfo": "a,2,m"}\n{"id": 2, "user\n')
    rows = files.read_json_lines(spark, f"{base}/p.json", "id bigint, userInfo string").collect()
    assert rows[0]["id"] == 1 and rows[1]["_corrupt_record"] is not None
    df = spark.createDataFrame([(1.0, Vectors.sparse(5, [0, 3], [2.0, 4.0]))], ["label", "features"])
    files.write_libsvm(df, f"{base}/svm")
    back = files.read_libsvm(spark, f"{base}/svm", 5).first()
    assert back["label"] == 1.0 and back["features"].toArray().tolist() == [2.0, 0.0, 0.0, 4.0, 0.0]


def test_catalog_tables_and_global_views(spark):
    base = tempfile.mkdtemp(prefix="tessera-cat-")
    df = spark.createDataFrame([("a", 19), ("b", 30)], "name string, age int")
    t = replace_table(df, "people_test", f"{base}/people")
    assert t.count() == 2
    view = publish_global_view(df, "people_shared_test")
    assert spark.newSession().sql(f"SELECT count(*) FROM {view}").first()[0] == 2
    listing = catalog_listing(spark).where("table_name = 'people_test'").collect()
    assert {(r["column_name"], r["data_type"]) for r in listing} == {("name", "string"), ("age", "int")}


def test_partition_operators(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    doubled = map_batches(df, lambda b: pd.DataFrame({"id": b["id"], "twice": b["id"] * 2}), "id long, twice long")
    assert doubled.agg({"twice": "sum"}).first()[0] == 2 * sum(range(100))
    laid = colocate(df, 4, "k")
    per_part = laid.rdd.mapPartitions(lambda rows: [sorted({r["k"] for r in rows})]).collect()
    seen = [k for part in per_part for k in part]
    assert len(seen) == len(set(seen)) == 7
    assert fewer_partitions(laid, 2).rdd.getNumPartitions() == 2
