"""Outputs that jobs save beside their result, and actions run for each row."""

import os
import tempfile

from tessera.functions.parsing import ratio_hundredths
from tessera.operators.graph import MISSING
from tessera.plans import cases, corpus, graph, people
from tessera.sources import files


def test_second_run_replaces_the_first(spark, small, medium):
    for folder in (medium, small):
        result = cases.case_report_ingest(spark, folder)
        assert spark.table("case_snapshots").count() == result.count()


def test_kept_vertices_can_be_found(spark, small):
    graph.graph_subgraph_age30(spark, small)
    want = {r.id for r in graph.vertices(spark, small).where("age >= 30").collect()}
    kept = spark.table("subgraph_vertices").collect()
    assert {r.id for r in kept} == want and all(r.occupation != MISSING for r in kept)


def test_broken_lines_are_set_aside(spark, medium):
    people.student_profiles(spark, medium)
    broken = [r[0] for r in spark.table("people_broken_lines").collect()]
    total = spark.read.parquet(f"{medium}/people_json.parquet").count()
    assert 0 < len(broken) < total / 20 and not any(line.rstrip().endswith("}") for line in broken)


def test_every_found_line_gets_its_action(spark, small):
    folder = tempfile.mkdtemp(prefix="tessera-found-")

    def touch(row):
        with open(os.path.join(folder, str(row.line_id)), "w") as out:
            out.write(row.value)

    found = corpus.line_search(spark, small, "a.", touch).collect()
    assert found and {r.line_id: r.value for r in found} == {int(n): open(os.path.join(folder, n)).read() for n in os.listdir(folder)}


def test_sequence_files_hold_large_counts(spark):
    path = tempfile.mkdtemp(prefix="tessera-seq-") + "/out"
    rows = [("a", 1), ("b", 2**31), ("c d", 2**62)]
    files.write_sequence_file(spark.createDataFrame(rows, "word string, count long"), path)
    assert sorted(map(tuple, files.read_sequence_file(spark, path, "word string, count bigint").collect())) == rows


def test_ratios_of_garbled_counts_are_missing(spark):
    df = spark.createDataFrame([(1, 3), (9 * 10**18, 1), (1, -(2**63))], "a long, b long")
    assert [r[0] for r in df.select(ratio_hundredths(df.a, df.b)).collect()] == [3333, None, None]
