"""Groups of similar items: from shared keys to links to connected classes.

An item (a text, a line) carries a list of keys; two items that share a key
are a candidate pair. ``link_groups`` finds the connected classes of the pairs
that a caller's check confirms, without listing all pairs of a large class:

1. In each bucket (the items of one key) the item that shares the most keys
   with others leads, and every other item is checked against it. Copies of
   one text join their class here, with one pair per item and bucket.
2. Items still outside the largest class of their bucket are compared with
   the whole bucket. Fingerprints, compared inside the join, drop pairs that
   are far apart, and a pair is taken from its first shared key only.

So no link that the keys can find is lost, and the cost beyond the first step
depends on the items that resemble a large class without belonging to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traction.session import shared_dir

#: With this setting, Spark drops the shuffle files of a query when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the cluster's shared checkpoint folder and go on from there.

    What was shuffled on the way is not needed any more and leaves the disks.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        # The setting holds for queries made under it, so this must be a new one.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (``a``, ``b``, long).

    Returns ``node``, ``component`` (its smallest node) for every node that an
    edge names. Each round hangs a node's larger neighbours, then its smaller
    ones, under the smallest, until every component is a star. A node with
    very many neighbours costs one row per neighbour, never a collected list.
    """
    state = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        mark = state.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if mark == seen or not mark.n:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = mark
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        state = cut(small.unionByName(low.select("a", F.col("m").alias("b"))).distinct())


def link_groups(nodes: DataFrame, near: Callable[[Column, Column], Column],
                confirm: Callable[[DataFrame], DataFrame],
                sharpen: Callable[[DataFrame], DataFrame] | None = None,
                nearer: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Classes of ``nodes`` (``node`` long, ``keys`` array<long>, ``print`` array<long>).

    ``near(print_a, print_b)`` tells whether two fingerprints can belong to a
    pair, and ``confirm`` leaves of stored pairs (``a``, ``b``) those that are
    similar. For the second step, ``sharpen`` may give the nodes that are still
    open (``node``) longer fingerprints (``node``, ``print``), which ``nearer``
    compares. Returns ``node``, ``component`` for the nodes with a link.
    """
    members = nodes.select("node", F.explode("keys").alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = cut(members.join(sizes, "key"))
    ranks = shared.groupBy("node").agg(F.sum("size").alias("rank"))
    prints = cut(nodes.join(ranks, "node"))

    lead = (shared.join(ranks, "node").groupBy("key")
            .agg(F.max(F.struct("rank", "node")).alias("lead")).select("key", F.col("lead.node").alias("lead")))
    pairs = shared.join(lead, "key").where("node <> lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct()
    pairs = (pairs.join(prints.select(F.col("node").alias("a"), F.col("print").alias("pa")), "a")
             .join(prints.select(F.col("node").alias("b"), F.col("print").alias("pb")), "b")
             .where(near(F.col("pa"), F.col("pb"))).select("a", "b"))
    first = cut(confirm(cut(pairs)))
    found = components(first)

    classed = shared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = (classed.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
            .agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("classes")).where("classes > 1")
            .select("key", F.col("top.component").alias("main")))
    open_ = cut(classed.join(main, "key").join(lead, "key").where("node <> lead").select("key", "main", "component", "node"))
    if sharpen:
        near, longer = nearer, sharpen(cut(open_.select("node").distinct()))
        prints = prints.drop("print").join(longer, "node")
    open_ = cut(open_.join(prints.select("node", "keys", "print"), "node"))
    rest, other = open_.where("component <> main").alias("x"), open_.alias("y")
    pairs = rest.join(other, F.expr(
        "x.key = y.key and x.component <> y.component and (y.component = y.main or x.node < y.node)")
        & near(F.col("x.print"), F.col("y.print"))
        & (F.array_intersect("x.keys", "y.keys")[0] == F.col("x.key"))
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    return components(first.unionByName(cut(confirm(cut(pairs)))))
