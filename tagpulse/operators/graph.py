"""The hashtag co-occurrence graph: pair counts, clusters and centrality.

Pairs come from a self-join of (post_id, tag) on post_id, so only tags of the
same post meet; a post carries a handful of tags.  Two tags share an edge
when at least two posts carry both.  Clusters are connected components found
by min-label propagation with pointer jumping, PageRank by an accelerated
iteration.  Both iterate with joins and aggregations, cut lineage with reliable
checkpoints, and stop on convergence rather than after a fixed number of
rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.session import checkpoint_root
from tagpulse.sources.tables import unique_occurrences

MIN_SHARED_POSTS = 2
DAMPING = 0.85
TOLERANCE = 1e-12
MAX_ROUNDS = 10_000
CHECKPOINT_EVERY = 5


def post_tags(occ: DataFrame) -> DataFrame:
    """Distinct (post_id, tag) of the store, replays removed, nulls left out."""
    rows = unique_occurrences(occ, "value").where(F.col("value").isNotNull())
    return rows.select("post_id", F.col("value").alias("tag")).distinct()


def cooccurrence(occ: DataFrame) -> DataFrame:
    """Posts per unordered pair of different tags (tag_a < tag_b)."""
    pt = post_tags(occ)
    a = pt.select("post_id", F.col("tag").alias("tag_a"))
    b = pt.select("post_id", F.col("tag").alias("tag_b"))
    pairs = a.join(b, "post_id").where(F.col("tag_a") < F.col("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def edges(occ: DataFrame, min_posts: int = MIN_SHARED_POSTS) -> DataFrame:
    """Undirected weighted edges (tag_a < tag_b, weight = shared posts)."""
    return cooccurrence(occ).where(F.col("posts") >= min_posts).select(
        "tag_a", "tag_b", F.col("posts").alias("weight"))


def _directed(e: DataFrame) -> DataFrame:
    return (e.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), "weight")
            .unionByName(e.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"),
                                  "weight")))


def _cut(df: DataFrame, i: int, every: int = CHECKPOINT_EVERY) -> DataFrame:
    if i % every == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.persist()


def connected_components(e: DataFrame) -> DataFrame:
    """value -> smallest value of its component (code-point order)."""
    adj = _directed(e).select("src", "dst").persist()
    labels = adj.select(F.col("src").alias("value")).distinct().withColumn(
        "label", F.col("value"))
    labels = _cut(labels, 0, every=1)
    for i in range(1, MAX_ROUNDS + 1):
        spread = adj.join(labels.withColumnRenamed("value", "src"), "src").select(
            F.col("dst").alias("value"), "label")
        merged = labels.unionByName(spread).groupBy("value").agg(F.min("label").alias("label"))
        # Pointer jumping: a node may take the label of its label.
        hop = merged.alias("m").join(
            merged.select(F.col("value").alias("lv"), F.col("label").alias("ll")),
            F.col("m.label") == F.col("lv"), "left").select(
            F.col("m.value").alias("value"),
            F.least(F.col("m.label"), F.coalesce(F.col("ll"), F.col("m.label"))).alias("label"))
        # The self-join doubles the plan each round, so every round is checkpointed.
        hop = _cut(hop, i, every=1)
        changed = hop.join(labels.withColumnRenamed("label", "old"), "value").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = hop
        if changed == 0:
            adj.unpersist()
            return labels
    raise RuntimeError("connected components did not converge")


def clusters(occ: DataFrame) -> DataFrame:
    """Each tag with an edge, its cluster (smallest member) and the cluster size."""
    labels = connected_components(edges(occ))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        "value", F.col("label").alias("cluster"), "size")


def pagerank(e: DataFrame, damping: float = DAMPING, tol: float = TOLERANCE) -> DataFrame:
    """PageRank of the weighted undirected graph; scores sum to 1.

    An undirected graph's transition matrix has real eigenvalues, so Chebyshev
    acceleration applies: each round also steps away from the scores of two
    rounds ago.  With the usual damping the error falls to 0.56 a round instead
    of 0.85.  Every node has an edge, so no rank mass dangles.
    """
    d = _directed(_cut(e, 0))
    total = d.groupBy("src").agg(F.sum("weight").alias("total"))
    trans = d.join(total, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("p")).persist()
    nodes = total.count()
    if not nodes:
        return total.select(F.col("src").alias("value"), F.lit(0.0).alias("score"))
    ranks = total.select(F.col("src").alias("value"), F.lit(1.0 / nodes).alias("score"),
                         F.lit(0.0).alias("last"))
    factor, held = 1.0, []
    for i in range(1, MAX_ROUNDS + 1):
        flow = trans.join(ranks, trans.src == ranks.value).groupBy("dst").agg(
            F.sum(F.col("p") * F.col("score")).alias("flow"))
        step = (1 - damping) / nodes + damping * F.col("flow") - F.col("last")
        ranks = _cut(flow.join(ranks, flow.dst == ranks.value).select(
            "value", (factor * step + F.col("last")).alias("score"), F.col("score").alias("last")), i)
        factor = 1 / (1 - damping ** 2 * factor / (2 if i == 1 else 4))
        if i % CHECKPOINT_EVERY:
            held.append(ranks)
            continue
        while held:
            held.pop().unpersist()
        if ranks.agg(F.sum(F.abs(F.col("score") - F.col("last")))).first()[0] < tol:
            trans.unpersist()
            return ranks.select("value", "score")
    raise RuntimeError("PageRank did not converge")


def hashtag_rank(occ: DataFrame) -> DataFrame:
    return pagerank(edges(occ))


# DuckDB statement stating the pair counts.
HASHTAG_COOCCURRENCE_SQL = """
WITH occ AS (SELECT * FROM hash_tag QUALIFY row_number() OVER (PARTITION BY post_id, pos ORDER BY id) = 1),
pt AS (SELECT DISTINCT post_id, value AS tag FROM occ WHERE value IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM pt a JOIN pt b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY 1, 2
"""
