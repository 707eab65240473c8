"""Graph algorithms over edge tables (src, dst) as DataFrame joins in a driver-side loop.

Every round is a join of the current per-vertex state with the edge table (cached by source) and a keyed aggregate; state is materialised through ``cut`` (a lineage cut in shared storage) each
round, so plans stay the same size and lost executors recompute at most one round.  Frontier loops
(components, reachability, closure, delta ranks) only move the vertices that changed last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
HUB_LINKS = 100_000
GROUP_SOURCES = 500


def multi_edges(edges: DataFrame) -> DataFrame:
    """(src, dst, mult): repeated edges collapsed with their multiplicity, plus out-degree of src."""
    m = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    deg = m.groupBy("src").agg(F.sum("mult").alias("outdeg"))
    return m.join(deg, "src")


class HeldEdges:
    """``edges`` materialised, then cached in as many hash partitions of their source as a join uses, so that
    rounds joining them only move their own rows.  A lost part is read back from storage.

    The links of a source with more than ``HUB_LINKS`` are dealt into parts of about that many, which are hashed to
    partitions apart; such a source's state is copied to every part.  Without such sources nothing is copied.
    """

    def __init__(self, edges: DataFrame, cut):
        edges = cut(edges)
        n_parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hubs = cut(edges.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / HUB_LINKS).cast("int").alias("parts")).where("parts > 1"))
        self.hubs = None if hubs.isEmpty() else hubs
        if self.hubs is not None:
            part = F.coalesce(F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int"), F.lit(0))
            edges = edges.join(hubs, "src", "left").withColumn("part", part).drop("parts")
        self.keys = ["src"] if self.hubs is None else ["src", "part"]
        self.rows = edges.repartition(n_parts, *self.keys).sortWithinPartitions(*self.keys).persist()

    def with_state(self, state: DataFrame) -> DataFrame:
        """The edges whose source has a row in ``state`` (id, ...), with that row's columns.

        The state moves between the executors: broadcast, it would pass through the driver every round.
        """
        state = state.withColumnRenamed("id", "src")
        if self.hubs is not None:
            last = F.coalesce(F.col("parts"), F.lit(1)) - 1
            state = state.join(self.hubs, "src", "left").withColumn("part", F.explode(F.sequence(F.lit(0), last))).drop("parts")
        return self.rows.join(state.hint("merge"), self.keys)

    def release(self) -> None:
        self.rows.unpersist()


def power_iteration(pairs: DataFrame, cut, max_iter: int = 20) -> DataFrame:
    """(id, x): where power iteration over an undirected weighted graph stands after at most ``max_iter`` rounds.

    ``pairs`` (a, b, weight) holds each pair once.  From x = degree / total, a round gives each vertex the weighted mean
    of its neighbours, scaled to sum 1.  Rounds end early once the total change stays the same.
    """
    links = cut(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight")
                .union(pairs.select("b", "a", "weight")))
    degrees = cut(links.groupBy(F.col("dst").alias("id")).agg(F.sum("weight").alias("degree")))
    n, total = degrees.agg(F.count(F.lit(1)), F.sum("degree")).first()
    shares = links.join(degrees.withColumnRenamed("id", "dst"), "dst").select("src", "dst", (F.col("weight") / F.col("degree")).alias("share"))
    held = HeldEdges(shares, cut)
    state, change = degrees.select("id", (F.col("degree") / F.lit(total)).alias("x")), None
    for _ in range(max_iter):
        means = held.with_state(state).groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("share") * F.col("x")).alias("mean"))
        moved = cut(means.join(state, "id"))
        scale = moved.agg(F.sum("mean")).first()[0]
        before, change = change, moved.agg(F.sum(F.abs(F.col("mean") / F.lit(scale) - F.col("x")))).first()[0]
        state = moved.select("id", (F.col("mean") / F.lit(scale)).alias("x"))
        if change is None or before is not None and abs(change - before) <= max(1e-5 / n, 1e-8):
            break
    held.release()
    return state


def undirected_simple(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges (a < b), self links dropped."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())


def pagerank_dropout(vertices: DataFrame, edges: DataFrame, n: int, cut, damping: float = DAMPING,
                     max_iter: int = 10, eps: float = 1e-4) -> DataFrame:
    """Normalised PageRank where pages that receive nothing drop out and dangling mass is lost.

    Start 1/n; each round r'(v) = d * sum(r(u) / outdeg(u)) + (1 - d) / n over pages that receive;
    stop after ``max_iter`` rounds or after the first round in which no page ranked in both rounds
    moved by more than ``eps``.  Returns (id, rank).
    """
    e = HeldEdges(multi_edges(edges), cut)
    ranks = cut(vertices.select(F.col("id"), F.lit(1.0 / n).alias("rank")))
    for _ in range(max_iter):
        contrib = (e.with_state(ranks).groupBy("dst").agg(F.sum(F.col("rank") * F.col("mult") / F.col("outdeg")).alias("s")))
        new = cut(contrib.select(F.col("dst").alias("id"), (damping * F.col("s") + (1 - damping) / n).alias("rank")))
        moved = (new.join(ranks.withColumnRenamed("rank", "old"), "id")
                 .agg(F.max(F.abs(F.col("rank") - F.col("old"))).alias("m")).collect()[0]["m"])
        ranks = new
        if moved is None or moved <= eps:
            break
    e.release()
    return ranks


def pagerank_sources(edges: DataFrame, cut, iters: int = 10, damping: float = DAMPING) -> DataFrame:
    """Unnormalised PageRank over distinct edges: linking pages start at 1.0; each round
    r'(v) = (1 - d) + d * sum(r(u) / outdeg(u)) over pages that receive.  Returns (id, rank)."""
    e = HeldEdges(multi_edges(edges.select("src", "dst").distinct()), cut)
    ranks = cut(e.rows.select(F.col("src").alias("id")).distinct().withColumn("rank", F.lit(1.0)))
    for _ in range(iters):
        contrib = (e.with_state(ranks).groupBy("dst").agg(F.sum(F.col("rank") * F.col("mult") / F.col("outdeg")).alias("s")))
        ranks = cut(contrib.select(F.col("dst").alias("id"), ((1 - damping) + damping * F.col("s")).alias("rank")))
    e.release()
    return ranks


def pagerank_delta(edges: DataFrame, cut, max_iter: int = 100, damping: float = DAMPING,
                   threshold_mass: float = 1e-4) -> DataFrame:
    """PageRank that propagates only rank changes.

    n = number of vertices.  Initial ranks: each source gives d/(n * outdeg) to every target and
    (1 - d)/n to itself.  Deltas start as rank - 1/n; each round, d * delta(u)/outdeg(u) flows along
    edges, summed changes of at most ``threshold_mass``/n in magnitude are dropped, and the rest are
    added to ranks.  Stops when no change remains or after ``max_iter`` rounds.  Returns (id, rank).
    """
    e = HeldEdges(multi_edges(edges), cut)
    n = e.rows.select(F.col("src").alias("v")).union(e.rows.select("dst")).distinct().count()
    thr = threshold_mass / n
    init_parts = (e.rows.select(F.col("dst").alias("id"), (F.col("mult") * damping / (n * F.col("outdeg"))).alias("r"))
                  .unionByName(e.rows.select(F.col("src").alias("id"), F.lit((1 - damping) / n).alias("r")).distinct()))
    ranks = cut(init_parts.groupBy("id").agg(F.sum("r").alias("rank")))
    deltas = cut(ranks.select("id", (F.col("rank") - 1.0 / n).alias("delta")))
    for _ in range(max_iter):
        nd = (e.with_state(deltas).groupBy("dst").agg(F.sum(damping * F.col("delta") * F.col("mult") / F.col("outdeg")).alias("delta"))
              .where(F.abs("delta") > thr).select(F.col("dst").alias("id"), "delta"))
        nd = cut(nd)
        if nd.isEmpty():
            break
        ranks = cut(ranks.join(nd, "id", "left").select("id", (F.col("rank") + F.coalesce("delta", F.lit(0.0))).alias("rank")))
        deltas = nd
    e.release()
    return ranks


def pagerank_fixed_point(vertices: DataFrame, edges: DataFrame, cut, damping: float = DAMPING,
                         tol: float = 1e-7) -> DataFrame:
    """Library-style PageRank: every vertex keeps a rank, r(v) = (1 - d) + d * sum(r(u)/outdeg(u)),
    iterated until no rank moves by more than the share ``tol`` of itself, then scaled so the ranks sum to the vertex count.
    Returns (id, rank)."""
    e = HeldEdges(multi_edges(edges), cut)
    ranks = cut(vertices.select("id", F.lit(1.0).alias("rank")))
    while True:
        contrib = (e.with_state(ranks).groupBy("dst").agg(F.sum(F.col("rank") * F.col("mult") / F.col("outdeg")).alias("s")))
        new = cut(vertices.join(contrib.hint("merge"), vertices.id == contrib.dst, "left")
                  .select("id", ((1 - damping) + damping * F.coalesce("s", F.lit(0.0))).alias("rank")))
        moved = new.join(ranks.withColumnRenamed("rank", "old").hint("merge"), "id").agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old"))).collect()[0][0]
        ranks = new
        if moved is None or moved <= tol:
            break
    e.release()
    total = ranks.agg(F.sum("rank"), F.count(F.lit(1))).collect()[0]
    scale = (total[1] / total[0]) if total[0] else 1.0
    return ranks.select("id", (F.col("rank") * scale).alias("rank"))


def connected_components(vertices: DataFrame, edges: DataFrame, cut) -> DataFrame:
    """Smallest vertex id reachable ignoring direction.  Returns (id, component).

    Two star steps alternate until the links stop changing: first every vertex hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Paths shrink by a constant factor each
    round, so a long chain settles in a logarithmic number of rounds, and each round keeps at most the
    links it got.
    """
    links, before = cut(undirected_simple(edges)), None
    while (now := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).collect()[0]) != before:
        before = now
        ends = links.select(F.col("a").alias("v"), F.col("b").alias("w")).unionByName(
            links.select(F.col("b").alias("v"), F.col("a").alias("w")))
        lowest = ends.groupBy("v").agg(F.min("w").alias("low")).select("v", F.least("v", "low").alias("low"))
        large = ends.where("w > v").join(lowest, "v").select(F.col("low").alias("a"), F.col("w").alias("b")).distinct()
        hub = large.groupBy("b").agg(F.min("a").alias("low"))
        moved = large.join(hub, "b").where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
        links = cut(moved.unionByName(hub.select(F.col("low").alias("a"), "b")).distinct())
    return (vertices.select("id").join(links.select(F.col("b").alias("id"), "a"), "id", "left")
            .select("id", F.coalesce("a", "id").alias("component")))


def bfs_hops(edges: DataFrame, sources: DataFrame, cut) -> DataFrame:
    """Fewest directed hops from any of ``sources`` (id) to every reachable vertex, level by level.

    Returns (id, hops), with 0 for the sources themselves."""
    e = HeldEdges(edges.select("src", "dst").distinct(), cut)
    dist = cut(sources.select("id", F.lit(0).cast("bigint").alias("hops")).distinct())
    frontier = dist
    level = 0
    while True:
        level += 1
        nxt = (e.with_state(frontier).select(F.col("dst").alias("id")).distinct()
               .join(dist, "id", "left_anti").withColumn("hops", F.lit(level).cast("bigint")))
        nxt = cut(nxt)
        if nxt.isEmpty():
            e.release()
            return dist
        dist = cut(dist.unionByName(nxt))
        frontier = nxt


def strong_groups(edges: DataFrame, cut) -> DataFrame:
    """(id, member_of): vertices that reach each other, under the id of one of them; others are left out.

    The best linked vertex that reaches a vertex marks it.  Those that reach back to their mark by vertices of the
    same mark form a group with it.  This is repeated among the rest while groups are found, so a few small
    groups may be left out.
    """
    links, groups = cut(edges.where("src <> dst").select("src", "dst").distinct()), None
    while True:
        links = cut(links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                    .join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))
        ends = links.select(F.col("src").alias("id"), F.lit(1).alias("out")).unionByName(links.select(F.col("dst").alias("id"), F.lit(0).alias("out")))
        strength = F.least(F.sum("out"), F.count(F.lit(1)) - F.sum("out"))
        marks = cut(ends.groupBy("id").agg(strength.alias("strength")).select("id", F.struct("strength", "id").alias("mark"), F.lit(True).alias("moved")))
        e = HeldEdges(links, cut)
        while not (moved := marks.where("moved")).isEmpty():
            arrived = e.with_state(moved.select("id", "mark")).groupBy("dst").agg(F.max("mark").alias("new"))
            higher = F.coalesce(F.col("new") > F.col("mark"), F.lit(False))
            marks = cut(marks.join(arrived, F.col("id") == F.col("dst"), "left")
                        .select("id", F.when(higher, F.col("new")).otherwise(F.col("mark")).alias("mark"), higher.alias("moved")))
        e.release()
        marks = marks.select("id", F.col("mark.id").alias("member_of"))
        back = (links.join(marks.select(F.col("id").alias("src"), F.col("member_of").alias("a")), "src")
                .join(marks.select(F.col("id").alias("dst"), F.col("member_of").alias("b")), "dst").where("a = b")
                .select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        reached = bfs_hops(back, marks.where("id = member_of").select("id"), cut)
        found = cut(marks.join(reached, "id", "left_semi"))
        groups = found if groups is None else groups.unionByName(found)
        if found.where("id <> member_of").isEmpty():
            return groups
        links = (links.join(found.select(F.col("id").alias("src")), "src", "left_anti")
                 .join(found.select(F.col("id").alias("dst")), "dst", "left_anti").select("src", "dst"))


def transitive_closure(edges: DataFrame, cut) -> DataFrame:
    """All (src, dst) joined by a directed path of one or more edges.

    Vertices that reach each other reach the same others, so they are taken as one.  Among these the
    pairs are found by semi-naive rounds: each extends only the pairs first found in the previous one by one edge.
    In the end each pair of groups stands for all pairs of their members.
    """
    edges = cut(edges.select("src", "dst").distinct())
    ids = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    groups = cut(ids.join(strong_groups(edges, cut), "id", "left").select("id", F.coalesce("member_of", "id").alias("member_of")))
    pairs = _closure(edges.join(groups.select(F.col("id").alias("src"), F.col("member_of").alias("a")), "src")
                     .join(groups.select(F.col("id").alias("dst"), F.col("member_of").alias("b")), "dst")
                     .select(F.col("a").alias("src"), F.col("b").alias("dst")), cut)
    # A large group meets its sources in several tasks, each with a share of the sources.
    parts = groups.groupBy("member_of").agg((F.ceil(F.count(F.lit(1)) / GROUP_SOURCES)).cast("int").alias("parts"))
    sources = (pairs.join(groups.select(F.col("id").alias("start"), F.col("member_of").alias("src")), "src")
               .join(parts.withColumnRenamed("member_of", "dst"), "dst")
               .select("start", F.col("dst").alias("member_of"), F.pmod(F.xxhash64("start"), F.col("parts")).cast("int").alias("part")))
    targets = groups.join(parts, "member_of").select("member_of", F.col("id").alias("end"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return sources.join(targets.hint("merge"), ["member_of", "part"]).select(F.col("start").alias("src"), F.col("end").alias("dst"))


def _closure(edges: DataFrame, cut) -> DataFrame:
    e = HeldEdges(edges.distinct(), cut)
    closure = delta = cut(e.rows.select("src", "dst"))
    while True:
        ends = delta.select(F.col("dst").alias("id"), F.col("src").alias("start"))
        ext = e.with_state(ends).select(F.col("start").alias("src"), "dst").distinct()
        new = cut(ext.join(closure, ["src", "dst"], "left_anti"))
        if new.isEmpty():
            e.release()
            return closure
        closure = cut(closure.unionByName(new))
        delta = new


def triangles(edges: DataFrame) -> DataFrame:
    """Every triangle a < b < c of the undirected simple graph.

    Edges are oriented from the endpoint of lower (degree, id) to the higher one; wedges u->v->w are
    joined only along that orientation and closed by a semi join on u->w, so each triangle is found
    once and a high-degree vertex never expands its whole neighbourhood.
    """
    und = undirected_simple(edges)
    ends = und.select(F.col("a").alias("v")).unionAll(und.select(F.col("b").alias("v")))
    deg = ends.groupBy("v").agg(F.count(F.lit(1)).alias("d"))
    da, db = deg.select(F.col("v").alias("a"), F.col("d").alias("da")), deg.select(F.col("v").alias("b"), F.col("d").alias("db"))
    o = und.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = o.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("w"))
    x, y, z = oriented.alias("x"), oriented.alias("y"), oriented.alias("z")
    wedges = x.join(y, F.col("x.w") == F.col("y.u")).select(F.col("x.u").alias("p"), F.col("x.w").alias("q"),
                                                           F.col("y.w").alias("r"))
    closed = wedges.join(z, (F.col("p") == F.col("z.u")) & (F.col("r") == F.col("z.w")), "left_semi")
    s = F.sort_array(F.array("p", "q", "r"))
    return closed.select(s[0].alias("a"), s[1].alias("b"), s[2].alias("c"))
