"""Mix overlapping sources to target sizes with as few repeated words as possible."""

from __future__ import annotations

import heapq
from collections.abc import Hashable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.session import keep, table_path

BUCKETS = 4096
WORDS = r"[^\x20\x09-\x0D]+"


def share_out(total: float, weights: Sequence[float], limits: Sequence[float]) -> list[float]:
    """Shares of `total` by weight, none above its limit; what one can't take goes to the others."""
    shares, left = [0.0] * len(weights), set(range(len(weights)))
    while left:
        whole = sum(weights[k] for k in left)
        full = {k for k in left if total * weights[k] >= limits[k] * whole}
        for k in full or left:
            shares[k] = float(limits[k]) if full else total * weights[k] / whole
        if not full:
            break
        total -= sum(limits[k] for k in full)
        left -= full
    return shares


def route(supplies: dict[tuple, int], quotas: dict[Hashable, int], copies: int) -> dict[tuple, int]:
    """Words to take from each membership pattern: a flow of least cost into the quotas.

    Each pattern offers its words `copies` times, the k-th time at cost k, so
    repeats are spread evenly. Paths of least cost are filled one after another.
    """
    edges: list[list] = []  # to, room, cost; the edge back stands beside each one
    at: dict[Hashable, list[int]] = {}

    def edge(a, b, room, cost):
        for start, end, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            at.setdefault(start, []).append(len(edges))
            edges.append([end, r, c])
    for no, (members, words) in enumerate(supplies.items()):
        for copy in range(copies):
            edge("from", ("pattern", no), words, copy)
        for source in members:
            edge(("pattern", no), ("source", source), words * copies, 0)
    for source, quota in quotas.items():
        edge(("source", source), "to", quota, 0)
    height = dict.fromkeys(at, 0)
    while "from" in at:
        far, came, heap, order = {"from": 0}, {}, [(0, 0, "from")], 0
        while heap:
            cost, _, node = heapq.heappop(heap)
            if cost > far[node]:
                continue
            for k in at[node]:
                end, room, price = edges[k]
                through = cost + price + height[node] - height[end]
                if room and through < far.get(end, float("inf")):
                    far[end], came[end], order = through, k, order + 1
                    heapq.heappush(heap, (through, order, end))
        if "to" not in far:
            break
        most = max(far.values())
        for node in height:
            height[node] += far.get(node, most)
        path, node = [], "to"
        while node != "from":
            path.append(came[node])
            node = edges[came[node] ^ 1][0]
        room = min(edges[k][1] for k in path)
        for k in path:
            edges[k][1] -= room
            edges[k ^ 1][1] += room
    # What has flowed along an edge is the room of the edge back.
    flows = [edges[k + 1][1] for k in at.get("from", [])]
    return {members: sum(flows[no * copies:(no + 1) * copies]) for no, members in enumerate(supplies)}


def mix_sources(documents: DataFrame, quotas: dict[str | None, float], copies: int = 2, id_col: str = "doc_id",
                sources_col: str = "sources", size_col: str = "size", seed: int = 0) -> DataFrame:
    """How many words of each document a mixture takes.

    documents: id, sources (an array; a document may belong to several) and size
    in words. quotas: words wanted of each source; they and the patterns of
    sources that occur together are handled on the driver, so sources must be a
    list that people set weights for, not one that grows with the rows.
    Documents are summed by pattern, route() decides how much of each pattern is
    taken, and the documents of a pattern follow in an order drawn by `seed`
    until that is reached. The last one is taken in part, so quotas are met to
    the word wherever the documents suffice.

    Returns the input columns named above and taken (0 to copies x size). Rows
    without size count as empty. Repeated rows are documents of their own.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = documents.select(id_col, sources_col, F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias(size_col),
                            F.array_sort(F.array_distinct(sources_col)).alias("_members"), draw.alias("_draw"),
                            F.shiftrightunsigned(draw, 52).cast("int").alias("_bucket"))
    buckets = keep(rows.groupBy("_members", "_bucket").agg(F.sum(size_col).alias("_words")), "mix_sources")
    patterns = {tuple(r["_members"] or ()): r["n"] for r in
                buckets.groupBy("_members").agg(F.sum("_words").alias("n")).collect()}
    taken = route(patterns, {s: round(q) for s, q in quotas.items()}, copies)
    plan = documents.sparkSession.createDataFrame(
        [(list(p), patterns[p], taken[p]) for p in patterns], "_members array<string>, _all long, _take long")
    # At most BUCKETS short rows for each pattern.
    before = Window.partitionBy("_members").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (buckets.withColumn("_start", F.coalesce(F.sum("_words").over(before), F.lit(0)))
              .withColumn("_members", F.coalesce("_members", F.array().cast("array<string>")))
              .join(F.broadcast(plan), "_members").drop("_words"))
    inside = Window.partitionBy("_members", "_bucket").orderBy("_draw", id_col, size_col).rowsBetween(
        Window.unboundedPreceding, -1)
    place = F.col("_start") + F.coalesce(F.sum(size_col).over(inside), F.lit(0))
    parts = [F.greatest(F.lit(0), F.least(F.col(size_col), F.col("_take") - copy * F.col("_all") - place))
             for copy in range(copies)]
    return (rows.withColumn("_members", F.coalesce("_members", F.array().cast("array<string>")))
            .join(starts, ["_members", "_bucket"])
            .select(id_col, sources_col, size_col, sum(parts[1:], parts[0]).cast("long").alias("taken")))


def mix_by_weight(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                  copies: int = 2) -> DataFrame:
    """Mix documents (doc_id, text, source) so that together they give `share` times their words.

    Sources in alphabetical order, the missing one last, get the weights in turn; no
    source gives more than `copies` times its words. Returns doc_id, size,
    source_size, target (of the source) and taken.
    """
    sized = keep(documents.select("doc_id", F.col("source").cast("string").alias("source"),
                                  F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")),
                 "mix_by_weight")
    sizes = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s))
    targets = share_out(share * sum(sizes.values()), [weights[k % len(weights)] for k in range(len(sources))],
                        [copies * sizes[s] for s in sources])
    aims = documents.sparkSession.createDataFrame(
        [([s], sizes[s], t) for s, t in zip(sources, targets)], "sources array<string>, source_size long, target double")
    mixed = mix_sources(sized.select("doc_id", F.array("source").alias("sources"), "size"),
                        dict(zip(sources, targets)), copies)
    return (mixed.join(F.broadcast(aims), "sources")
            .select("doc_id", "size", "source_size", "target", "taken"))


def mixed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All `documents` with the words that a mixture of their sources takes."""
    return mix_by_weight(spark.read.parquet(table_path(table_dir, "documents")))
