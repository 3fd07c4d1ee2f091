"""Click depth: a shortest-path search from every site's home page.

Each site's pages are hash-partitioned into shards based on its link count; most sites need only one. In each iteration,
every shard that received candidate depths (offers) runs a local search within one task and emits candidate depths
for pages in other shards. A single-shard site therefore converges in one iteration, regardless of its depth.
"""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.html import absolute_url, anchors
from yearbook.functions.shipping import register_module_by_value
from yearbook.limits import broadcast_if_small
from yearbook.operators.selection import union_all
from yearbook.operators.skew import get_max_group_rows, lookup_join
from yearbook.storage.workspace import materialize, materialize_as_parquet

register_module_by_value(__name__)

_SHARD = ["site", "shard"]
_SEARCH_RESULT_SCHEMA = (
    "site string, n_shards bigint, url string, depth int, is_offer boolean"
)
_MAX_PIECES_IN_PLAN = 16


def link_graph(pages: DataFrame) -> DataFrame:
    """Return the distinct `(site, url, target)` edges across all fetches. A page without links has a null target."""
    links = pages.select(
        "site", "url", F.explode_outer(anchors("html")["href"]).alias("href")
    )
    return links.select(
        "site", "url", absolute_url(F.col("href"), F.col("site")).alias("target")
    ).distinct()


def click_depths(graph: DataFrame) -> DataFrame:
    """Compute the shortest-path distance from `site/` to each page in a `link_graph`, or null if unreachable."""
    graph = materialize(graph)
    shard_counts = graph.groupBy("site").agg(
        F.ceil(F.count("*") / get_max_group_rows(graph.sparkSession)).alias("n_shards")
    )
    sharded = lookup_join(
        graph, shard_counts.where("n_shards > 1"), ["site"], "left"
    ).fillna(1, ["n_shards"])
    edges = sharded.withColumns(
        {
            "shard": _shard_of("url"),
            "leaves_shard": _shard_of("target") != _shard_of("url"),
        }
    )
    workset = edges.withColumn(
        "offered", F.expr("if(url = concat(site, '/'), 0, NULL)")
    )
    depth_dfs = []
    while True:
        results = materialize_as_parquet(
            workset.groupBy(*_SHARD).applyInArrow(_search_shard, _SEARCH_RESULT_SCHEMA)
        )
        results = results.withColumn("shard", _shard_of("url"))
        depth_dfs.append(results.where("NOT is_offer").select(*_SHARD, "url", "depth"))
        if len(depth_dfs) > _MAX_PIECES_IN_PLAN:
            depth_dfs = [materialize_as_parquet(_min_depths(*depth_dfs))]
        candidates = results.where("is_offer")
        if not (n_candidates := candidates.count()):
            return _min_depths(*depth_dfs).drop("shard")
        state = edges.unionByName(_min_depths(*depth_dfs), allowMissingColumns=True)
        active = state.join(
            broadcast_if_small(candidates.select(*_SHARD).distinct(), n_candidates),
            _SHARD,
            "left_semi",
        )
        workset = active.unionByName(
            _min_depths(candidates).withColumnRenamed("depth", "offered"),
            allowMissingColumns=True,
        )


def _shard_of(url_col: str) -> Column:
    return F.pmod(F.xxhash64(url_col), "n_shards")


def _min_depths(*dfs: DataFrame) -> DataFrame:
    return union_all(*dfs).groupBy(*_SHARD, "url").agg(F.min("depth").alias("depth"))


def _search_shard(table: pa.Table) -> pa.Table:
    """Run Dijkstra on a shard's edges, known depths and candidates. Return updated depths and cross-shard candidates."""
    depths = {}
    adjacency = defaultdict(list)
    queue = []
    n_shards = None
    for row in table.to_pylist():
        if row["offered"] is not None:
            queue.append((row["offered"], row["url"]))
        if row["n_shards"] is not None:
            n_shards = row["n_shards"]
            adjacency[row["url"]].append((row["target"], row["leaves_shard"]))
        elif row["offered"] is None:
            depths[row["url"]] = row["depth"]
    updates = dict.fromkeys(adjacency.keys() - depths.keys())
    candidates = {}
    heapq.heapify(queue)
    while queue:
        depth, url = heapq.heappop(queue)
        if url in adjacency and (depths.get(url) is None or depth < depths[url]):
            depths[url] = updates[url] = depth
            for target, leaves_shard in adjacency[url]:
                if target in adjacency:
                    heapq.heappush(queue, (depth + 1, target))
                elif leaves_shard and target is not None:
                    candidates.setdefault(target, depth + 1)
    n_rows = len(updates) + len(candidates)
    return pa.table(
        {
            "site": pa.repeat(table["site"][0], n_rows),
            "n_shards": pa.array([n_shards] * n_rows, pa.int64()),
            "url": pa.array([*updates, *candidates], pa.string()),
            "depth": pa.array([*updates.values(), *candidates.values()], pa.int32()),
            "is_offer": pa.array(
                [False] * len(updates) + [True] * len(candidates), pa.bool_()
            ),
        }
    )
