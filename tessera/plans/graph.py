"""Follow-graph jobs: vertices are ``accounts``, edges are ``follows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.session import run_dir
from tessera.sources.catalog import replace_table
from tessera.sources.tables import read_table

EDGE_PARTITIONS = 8


def edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "follows")


def vertices(spark: SparkSession, folder: str) -> DataFrame:
    accounts = read_table(spark, folder, "accounts").select(
        F.col("account_id").alias("id"), "name", "age", "occupation")
    return G.build_vertices(accounts, edges(spark, folder))


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return vertices(spark, folder)


def graph_triplets(spark: SparkSession, folder: str) -> DataFrame:
    t = G.triplets(vertices(spark, folder), edges(spark, folder))
    return t.select("src", "src_name", "src_age", "src_occupation", "dst", "dst_name", "dst_age", "dst_occupation",
                    "weight", "relation")


def graph_size(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex and edge counts in one pass over a tagged union, no join."""
    v = vertices(spark, folder).select(F.lit(1).alias("v"), F.lit(0).alias("e"))
    e = edges(spark, folder).select(F.lit(0).alias("v"), F.lit(1).alias("e"))
    return v.unionByName(e).agg(F.sum("v").cast("bigint").alias("vertices"), F.sum("e").cast("bigint").alias("edges"))


def graph_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return G.degrees(edges(spark, folder))


def graph_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many vertices have each total degree (vertices without edges are not counted)."""
    return G.degrees(edges(spark, folder)).groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))


def graph_max_degree(spark: SparkSession, folder: str) -> DataFrame:
    return G.max_degrees(G.degrees(edges(spark, folder)))


def graph_vertex_filter(spark: SparkSession, folder: str) -> DataFrame:
    return vertices(spark, folder).where(F.col("age") > 30).select("id", "name", "age")


def graph_heavy_edges(spark: SparkSession, folder: str) -> DataFrame:
    return edges(spark, folder).where(F.col("weight") > 5)


def graph_descending_edge_count(spark: SparkSession, folder: str) -> DataFrame:
    return edges(spark, folder).where(F.col("src") > F.col("dst")).agg(F.count(F.lit(1)).alias("edges"))


def graph_reverse(spark: SparkSession, folder: str) -> DataFrame:
    return G.reverse(edges(spark, folder))


def graph_subgraph_age30(spark: SparkSession, folder: str) -> DataFrame:
    """Edges among vertices aged 30 or more; the kept vertices are saved as table ``subgraph_vertices``."""
    kept, e = G.subgraph(vertices(spark, folder), edges(spark, folder), F.col("age") >= 30)
    replace_table(kept, "subgraph_vertices", run_dir(spark, "subgraph_vertices"))
    return e


def graph_components(spark: SparkSession, folder: str) -> DataFrame:
    return G.connected_components(vertices(spark, folder), edges(spark, folder))


def graph_components_masked(spark: SparkSession, folder: str) -> DataFrame:
    v = vertices(spark, folder)
    labels = G.connected_components(v, edges(spark, folder))
    real = v.where(~F.col("occupation").eqNullSafe(F.lit(G.MISSING)))
    return G.mask(labels, real)


def graph_older_followers_age(spark: SparkSession, folder: str) -> DataFrame:
    t = G.triplets(vertices(spark, folder), edges(spark, folder), attrs=("age",))
    return G.aggregate_messages(
        t, F.col("src_age") > F.col("dst_age"), F.col("src_age"),
        [F.count(F.lit(1)).alias("older"), F.avg("msg").alias("mean_age")],
    )


def graph_edge_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    t = G.triplets(vertices(spark, folder), edges(spark, folder), attrs=("occupation",))
    return t.select("src", "dst", F.concat("src_occupation", "relation", F.lit(" "), "dst_occupation").alias("description"))


def graph_age_shift(spark: SparkSession, folder: str) -> DataFrame:
    return vertices(spark, folder).select("id", "name", (F.col("age") + 10).alias("age"))


def graph_edge_layout(spark: SparkSession, folder: str, partitions: int = EDGE_PARTITIONS) -> DataFrame:
    """Write the edges hash-partitioned on (src, dst), so parallel edges share a file."""
    out = run_dir(spark, "edge_layout")
    edges(spark, folder).repartition(partitions, "src", "dst").write.parquet(out)
    return spark.read.parquet(out)


def graph_edge_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    return edges(spark, folder).select("src", "dst", (F.col("src") + 1).alias("attr"))


def graph_influence(spark: SparkSession, folder: str) -> DataFrame:
    return G.influence(vertices(spark, folder), edges(spark, folder))


def follow_communities(spark: SparkSession, folder: str) -> DataFrame:
    return G.communities(vertices(spark, folder), edges(spark, folder))


def follow_suggestions(spark: SparkSession, folder: str, most: int = 10) -> DataFrame:
    """For each account, whom those it follows follow most often, without those it follows already."""
    links = edges(spark, folder).where("src != dst").select("src", "dst").distinct()
    accounts = read_table(spark, folder, "accounts").select(F.col("account_id").alias("id"))
    known = links.select(F.col("src").alias("id"), F.col("dst").alias("other"))
    new = G.common_follow_counts(links).join(known, ["id", "other"], "left_anti")
    new = new.join(accounts, "id", "left_semi").join(accounts.withColumnRenamed("id", "other"), "other", "left_semi")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("common"), "other"))
    return new.withColumn("rank", place).where(F.col("rank") <= most).select(
        F.col("id").alias("account_id"), "rank", F.col("other").alias("suggested_id"), "common")


# Reference SQL (DuckDB) over views named accounts and follows.
_VERTICES = """
v AS (
  SELECT account_id AS id, name, age, occupation FROM accounts
  UNION ALL
  SELECT id, NULL, NULL, 'Missing' FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
  WHERE id NOT IN (SELECT account_id FROM accounts))"""

GRAPH_VERTICES_SQL = "WITH " + _VERTICES + " SELECT * FROM v"
GRAPH_TRIPLETS_SQL = "WITH " + _VERTICES + """
SELECT f.src, s.name, s.age, s.occupation, f.dst, d.name, d.age, d.occupation, f.weight, f.relation
FROM follows f LEFT JOIN v s ON f.src = s.id LEFT JOIN v d ON f.dst = d.id"""
GRAPH_SIZE_SQL = "WITH " + _VERTICES + " SELECT (SELECT count(*) FROM v) AS vertices, (SELECT count(*) FROM follows) AS edges"
GRAPH_DEGREES_SQL = """
SELECT id, sum(i) AS in_degree, sum(o) AS out_degree, sum(i) + sum(o) AS degree FROM (
  SELECT src AS id, 0 AS i, 1 AS o FROM follows UNION ALL SELECT dst, 1, 0 FROM follows) GROUP BY id"""
GRAPH_DEGREE_DISTRIBUTION_SQL = "SELECT degree, count(*) AS vertices FROM (" + GRAPH_DEGREES_SQL + ") GROUP BY degree"
GRAPH_MAX_DEGREE_SQL = "WITH d AS (" + GRAPH_DEGREES_SQL + """)
SELECT 'in' AS kind, id, in_degree AS degree FROM (SELECT * FROM d ORDER BY in_degree DESC, id LIMIT 1)
UNION ALL SELECT 'out', id, out_degree FROM (SELECT * FROM d ORDER BY out_degree DESC, id LIMIT 1)
UNION ALL SELECT 'total', id, degree FROM (SELECT * FROM d ORDER BY degree DESC, id LIMIT 1)"""
GRAPH_VERTEX_FILTER_SQL = "WITH " + _VERTICES + " SELECT id, name, age FROM v WHERE age > 30"
GRAPH_HEAVY_EDGES_SQL = "SELECT src, dst, weight, relation FROM follows WHERE weight > 5"
GRAPH_DESCENDING_EDGE_COUNT_SQL = "SELECT count(*) AS edges FROM follows WHERE src > dst"
GRAPH_REVERSE_SQL = "SELECT dst AS src, src AS dst, weight, relation FROM follows"
GRAPH_SUBGRAPH_AGE30_SQL = "WITH " + _VERTICES + """
SELECT src, dst, weight, relation FROM follows
WHERE src IN (SELECT id FROM v WHERE age >= 30) AND dst IN (SELECT id FROM v WHERE age >= 30)"""
GRAPH_COMPONENTS_SQL = "WITH RECURSIVE " + _VERTICES + """,
e AS (SELECT src AS a, dst AS b FROM follows UNION SELECT dst, src FROM follows),
reach(id, r) AS (SELECT id, id FROM v UNION SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a)
SELECT id, min(r) AS component FROM reach GROUP BY id"""
GRAPH_COMPONENTS_MASKED_SQL = "WITH RECURSIVE " + _VERTICES + """,
e AS (SELECT src AS a, dst AS b FROM follows UNION SELECT dst, src FROM follows),
reach(id, r) AS (SELECT id, id FROM v UNION SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a)
SELECT id, min(r) AS component FROM reach
WHERE id IN (SELECT id FROM v WHERE occupation IS DISTINCT FROM 'Missing') GROUP BY id"""
GRAPH_OLDER_FOLLOWERS_AGE_SQL = "WITH " + _VERTICES + """
SELECT f.dst AS id, count(*) AS older, avg(s.age) AS mean_age
FROM follows f JOIN v s ON f.src = s.id JOIN v d ON f.dst = d.id WHERE s.age > d.age GROUP BY f.dst"""
GRAPH_EDGE_DESCRIPTIONS_SQL = "WITH " + _VERTICES + """
SELECT f.src, f.dst, s.occupation || f.relation || ' ' || d.occupation AS description
FROM follows f LEFT JOIN v s ON f.src = s.id LEFT JOIN v d ON f.dst = d.id"""
GRAPH_AGE_SHIFT_SQL = "WITH " + _VERTICES + " SELECT id, name, age + 10 AS age FROM v"
GRAPH_EDGE_LAYOUT_SQL = "SELECT src, dst, weight, relation FROM follows"
GRAPH_EDGE_REWRITE_SQL = "SELECT src, dst, src + 1 AS attr FROM follows"
FOLLOW_SUGGESTIONS_SQL = """
WITH l AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
c AS (SELECT a.src AS id, b.dst AS other, count(*) AS common FROM l a JOIN l b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY common DESC, other) AS rank, other, common
FROM c WHERE (id, other) NOT IN (SELECT (src, dst) FROM l)
  AND id IN (SELECT account_id FROM accounts) AND other IN (SELECT account_id FROM accounts)
QUALIFY rank <= 10"""
