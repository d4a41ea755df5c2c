"""Property graphs as two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.

Edges are directed and may repeat; every operator keeps repeats unless it says
otherwise.  Hub vertices make some keys hot, so per-vertex counts use partial
aggregation and joins rely on adaptive skew splitting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, saved, scratch_tables

VERTEX_ATTRS = ("name", "age", "occupation")
MISSING = "Missing"


def build_vertices(vertices: DataFrame, edges: DataFrame, default: dict | None = None, id_col: str = "id") -> DataFrame:
    """All vertex rows plus a default-attribute vertex for every edge endpoint absent from them."""
    default = default or {"name": None, "age": None, "occupation": MISSING}
    endpoints = edges.select(F.col("src").alias(id_col)).union(edges.select(F.col("dst").alias(id_col))).distinct()
    missing = endpoints.join(vertices.select(id_col), id_col, "left_anti")
    fields = vertices.schema
    filled = missing.select(
        id_col, *[F.lit(default.get(c)).cast(fields[c].dataType).alias(c) for c in vertices.columns if c != id_col]
    )
    return vertices.unionByName(filled)


def triplets(vertices: DataFrame, edges: DataFrame, attrs: Sequence[str] = VERTEX_ATTRS) -> DataFrame:
    """Each edge with both endpoints' attributes prefixed ``src_`` and ``dst_``."""
    s = vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    d = vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(s, "src", "left").join(d, "dst", "left")


def degrees(edges: DataFrame) -> DataFrame:
    """In, out and total degree of every vertex that touches an edge, in one shuffle."""
    ends = edges.select(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o"))
    )
    agg = ends.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"), F.sum("o").cast("bigint").alias("out_degree"))
    return agg.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def max_degrees(degs: DataFrame) -> DataFrame:
    """Per kind, the vertex with the greatest degree, ties to the smallest id; one partial aggregate."""
    kinds = [("in", "in_degree"), ("out", "out_degree"), ("total", "degree")]
    best = [F.max(F.struct(F.col(c).alias("d"), (-F.col("id")).alias("neg_id"))).alias(k) for k, c in kinds]
    row = degs.agg(*best)
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), (-F.col(f"{k}.neg_id")).alias("id"), F.col(f"{k}.d").alias("degree")) for k, _ in kinds
    ])).alias("r"))
    return stacked.select("r.kind", F.col("r.id").cast("bigint").alias("id"), F.col("r.degree").cast("bigint").alias("degree"))


def reverse(edges: DataFrame) -> DataFrame:
    swapped = {"src": F.col("dst"), "dst": F.col("src")}
    return edges.select(*[swapped.get(c, F.col(c)).alias(c) for c in edges.columns])


def subgraph(vertices: DataFrame, edges: DataFrame, vertex_pred: Column) -> tuple[DataFrame, DataFrame]:
    """Vertices matching ``vertex_pred`` and the edges whose two ends both match."""
    kept = vertices.where(vertex_pred)
    ids = kept.select("id")
    e = edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    return kept, e.select(*edges.columns)


def mask(labels: DataFrame, keep_vertices: DataFrame) -> DataFrame:
    """Restrict per-vertex results to another graph's vertex set, keeping them unchanged."""
    return labels.join(keep_vertices.select("id"), "id", "left_semi")


def aggregate_messages(trips: DataFrame, send_when: Column, message: Column, merges: Sequence[Column], to: str = "dst") -> DataFrame:
    """Send ``message`` along edges where ``send_when`` holds and merge per receiving vertex.

    Vertices that receive nothing give no row.
    """
    msgs = trips.where(send_when).select(F.col(to).alias("id"), message.alias("msg"))
    return msgs.groupBy("id").agg(*merges)


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    """For each vertex of undirected ``links(src, dst)``, the least id among itself and its neighbours."""
    ends = F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("near")), F.struct(F.col("dst").alias("id"), F.col("src").alias("near"))))
    return links.select(ends.alias("e")).groupBy("e.id").agg(F.least(F.min("e.near"), F.col("id")).alias("low"))


def edge_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``id, component`` for each vertex that an edge touches, with its component's smallest id.

    Each round gives every vertex its lowest neighbour as parent, follows
    parents to the root in steps that double, and puts the roots in place of
    the ends of each edge.  Edges within a tree vanish and at least half of the
    vertices with them, a hub's in the first round; nothing gathers all members
    of a component under one key.  The lookups are plain joins of stored tables, which
    adaptive execution splits where a vertex is hot.  Every step is saved in the
    shared checkpoint folder, so a lost executor repeats one step at most, and
    the size that Spark expects of a table doesn't multiply from step to step.
    """
    with scratch_tables(edges.sparkSession) as kept:
        rest = kept(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), "component-links")
        labels = None
        for _ in range(max_rounds):
            if rest.isEmpty():
                break
            parents = kept(_lowest_neighbours(rest), "component-parents")
            moved = True
            while moved:
                up = parents.select(F.col("id").alias("low"), F.col("low").alias("higher"))
                parents = kept(parents.join(up, "low").select("id", F.col("higher").alias("low"), (F.col("higher") != F.col("low")).alias("moved")), "component-parents")
                moved = not parents.where("moved").isEmpty()
            of = lambda end: parents.select(F.col("id").alias(end), F.col("low").alias(f"{end}_low"))
            if labels is None:
                labels = parents.select("id", F.col("low").alias("component"))
            else:
                labels = kept(labels.join(of("component"), "component", "left").select("id", F.coalesce("component_low", "component").alias("component")), "component-labels")
            rest = kept(rest.join(of("src"), "src").join(of("dst"), "dst").where(F.col("src_low") != F.col("dst_low")).select(
                F.least("src_low", "dst_low").alias("src"), F.greatest("src_low", "dst_low").alias("dst")).distinct(), "component-links")
        else:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        if labels is None:
            return edges.select(F.col("src").alias("id"), F.col("src").alias("component")).where(F.lit(False))
        return saved(labels, "components")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every vertex with the smallest id of its weakly connected component; isolated ones label themselves."""
    labels = vertices.select("id").join(edge_components(edges, max_rounds), "id", "left")
    return labels.select("id", F.coalesce("component", "id").alias("component"))


def influence(vertices: DataFrame, edges: DataFrame, passed_on: float = 0.85, tolerance: float = 2e-5, steps_per_check: int = 4,
              max_steps: int = 1000) -> DataFrame:
    """``id, influence``: vertices followed by influential ones that follow few others count most.

    Each vertex has the same basic influence and passes ``passed_on`` of all it
    has to those it points to, in equal parts per edge.  The influences add up
    to the number of vertices.

    What a vertex receives starts at nothing and grows towards a fixed point,
    which is reached once no vertex gains more than ``tolerance`` of its
    influence in a step.  What vertices without edges would pass on is lost, so
    the values are scaled only at the end.  A step is one join and one sum on
    the same partitioning; every ``steps_per_check`` steps are checkpointed to
    the shared folder, so plans stay short and a lost executor repeats only those.
    """
    checkpoint_root(edges.sparkSession)
    out = edges.groupBy("src").agg(F.count("*").alias("edges"))
    shares = edges.groupBy("src", "dst").agg(F.count("*").alias("n")).join(out, "src")
    shares = shares.select("src", "dst", (passed_on * F.col("n") / F.col("edges")).alias("share")).checkpoint()

    def step(received: DataFrame | None) -> DataFrame:
        if received is None:
            return shares.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("received"))
        held = shares.join(received.withColumnRenamed("id", "src"), "src", "left")
        return held.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("share") * (1 + F.coalesce("received", F.lit(0.0)))).alias("received"))

    received = None
    for _ in range(0, max_steps, steps_per_check):
        for _ in range(steps_per_check - 1):
            received = step(received)
        before = received.checkpoint()
        received = step(before).checkpoint()
        gain = received.join(before.withColumnRenamed("received", "before"), "id").agg(
            F.max((F.col("received") - F.col("before")) / (1 + F.col("received")))).first()[0]
        if gain is None or gain <= tolerance:
            break
    else:
        raise RuntimeError(f"influence did not settle in {max_steps} steps")
    held = vertices.select("id").join(received, "id", "left").select("id", (1 + F.coalesce("received", F.lit(0.0))).alias("influence"))
    total = held.agg(F.sum("influence").alias("total"), F.count("*").alias("vertices")).first()
    return held.withColumn("influence", F.col("influence") * ((total["vertices"] / total["total"]) if total["total"] else 1.0))


def communities(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``id, community, members``: groups of vertices with many links inside and few between them.

    Edges count as links without a direction, once per pair.  Each group is
    named after its smallest vertex; vertices without links are on their own.

    Vertices start alone.  Uniting two groups gains the links between them less
    those expected by chance, given how many links either has.  In each round
    every group picks the neighbour it gains most with; two that pick each other
    unite, and groups that picked one of them join in.  It ends when no union
    gains anything.  The links between groups are counted together after each
    round, so the graph shrinks quickly.  Each step is saved in the shared
    checkpoint folder: Spark then knows its true size, instead of a product of
    sizes whose digits multiply from round to round until they fill the driver.
    Only the number of links comes back to the driver.
    """
    with scratch_tables(edges.sparkSession) as kept:
        labels = saved(_united(edges, max_rounds, kept), "communities")
    names = labels.groupBy("community").agg(F.min("id").alias("first"), F.count("*").alias("members"))
    named = labels.join(names, "community").select("id", F.col("first").alias("community"), "members")
    return vertices.select("id").distinct().join(named, "id", "left").select(
        "id", F.coalesce("community", "id").alias("community"), F.coalesce("members", F.lit(1)).cast("bigint").alias("members"))


def _united(edges: DataFrame, max_rounds: int, kept: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``id, community`` for linked vertices once no union gains anything; ``kept`` saves the table of each step."""
    links = edges.where(F.col("src") != F.col("dst")).select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    links = kept(links.distinct().withColumn("n", F.lit(1).cast("bigint")), "links")
    total = links.count()
    both_ends = lambda rows, *values: rows.select(F.explode(F.array(*[
        F.struct(F.col(a).alias("id"), F.col(b).alias("near"), *values) for a, b in (("src", "dst"), ("dst", "src"))])).alias("e")).select("e.*")
    sizes = kept(both_ends(links).groupBy("id").agg(F.count("*").alias("size")), "sizes")
    labels = sizes.select("id", F.col("id").alias("community"))
    for number in range(max_rounds):
        size_of = lambda end: sizes.select(F.col("id").alias(end), F.col("size").alias(f"{end}_size"))
        gain = F.col("n") - F.col("src_size").cast("double") * F.col("dst_size") / (2.0 * total)
        gains = links.join(size_of("src"), "src").join(size_of("dst"), "dst").withColumn("gain", gain).where("gain > 1e-9")
        # equal gains are common among small groups; a hash of both ends keeps them from all picking the same neighbour
        gains = gains.withColumn("tie", F.xxhash64("src", "dst", F.lit(number)))
        picks = kept(both_ends(gains, "gain", "tie").groupBy("id").agg(F.max(F.struct("gain", "tie", "near")).near.alias("near")), "picks")
        if picks.isEmpty():
            break
        pairs = picks.join(picks.select(F.col("near").alias("id"), F.col("id").alias("near")), ["id", "near"])
        centres = pairs.select(F.col("id").alias("near"), F.least("id", "near").alias("into"))
        moves = kept(picks.join(centres, "near").select("id", "into"), "moves")
        moved = lambda rows, column: rows.join(moves.select(F.col("id").alias(column), "into"), column, "left").withColumn(
            column, F.coalesce("into", column)).drop("into")
        labels = kept(moved(labels, "community"), "labels")
        sizes = kept(moved(sizes, "id").groupBy("id").agg(F.sum("size").alias("size")), "sizes")
        links = kept(moved(moved(links, "src"), "dst").where(F.col("src") != F.col("dst")).groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(F.sum("n").alias("n")), "links")
    else:
        raise RuntimeError(f"communities did not settle in {max_rounds} rounds")
    return labels


def common_follow_counts(links: DataFrame, block: int = 1000) -> DataFrame:
    """``id, other, common``: how many of those that ``id`` points to point to ``other``.

    ``links(src, dst)`` are distinct.  A vertex with many links on both sides
    joins all of one side with all of the other, so both are cut into blocks of
    about ``block`` links, and each pair of blocks is a join key of its own: no
    task gets more than ``block * block`` pairs of one vertex.
    """
    cells = lambda side: links.groupBy(F.col(side).alias("via")).agg(F.ceil(F.count("*") / block).alias(f"{side}_cells"))
    sizes = cells("dst").join(cells("src"), "via")
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    into = links.select(F.col("src").alias("id"), F.col("dst").alias("via")).join(sizes, "via").select(
        "via", "id", F.pmod(F.xxhash64("id"), F.col("dst_cells")).alias("row"), upto("src_cells").alias("column"))
    out = links.select(F.col("src").alias("via"), F.col("dst").alias("other")).join(sizes, "via").select(
        "via", "other", F.pmod(F.xxhash64("other"), F.col("src_cells")).alias("column"), upto("dst_cells").alias("row"))
    met = into.join(out, ["via", "row", "column"]).where(F.col("id") != F.col("other"))
    return met.groupBy("id", "other").agg(F.count("*").alias("common"))
