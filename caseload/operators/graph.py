"""Join-based graph algorithms whose iteration count is logarithmic in the longest path."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.operators import skew
from caseload.sources import scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `vertex` of the edges (`a`, `b`) with its `component`, the id of one member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each vertex is relabelled with
    the best-ranked among itself and its neighbours, self-loops are dropped, and the process repeats
    on the contracted graph with a new ranking. The first iteration ranks by id, which immediately
    collapses stars centred on their lowest member. Every iteration is materialized, so losing an
    executor costs at most one iteration.
    """
    label_history, edge_count = [], None
    for step in count():
        edges, edge_count = scratch.materialize_with_count(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct(),
            "edges",
            from_rows=edge_count,
        )
        if not edge_count:
            break
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (vertex, neighbour)")
        hot = skew.detect_hot_keys(adjacency, ["vertex"], rows=2 * edge_count)
        labels = scratch.materialize(
            _best_neighbours(adjacency, step, hot), "names", 2 * edge_count
        )
        edges = _relabel_vertices(
            _relabel_vertices(edges, labels, "a", "b", hot), labels, "b", "a", hot
        )
        label_history.append((labels, hot))

    if not label_history:
        return edges.selectExpr("a AS vertex", "b AS component")
    final_labels, _ = label_history.pop()
    for labels, hot in reversed(label_history):
        final_labels = _relabel_vertices(labels, final_labels, "name", "vertex", hot)
    return final_labels.selectExpr("vertex", "name AS component")


def _best_neighbours(ends: DataFrame, step: int, hot: skew.HotKeys) -> DataFrame:
    """Label each `vertex` with the best-ranked among itself and its neighbours, as `name`.

    Hot vertices outrank the rest, so each absorbs all its neighbours in one iteration rather than
    a random fraction of them.
    """

    def rank(vertex_col: str) -> Column:
        if not step:
            return F.col(vertex_col)
        random_rank = F.shiftrightunsigned(F.xxhash64(vertex_col, F.lit(step)), 1)
        return F.when(skew.is_hot_key([vertex_col], hot), -random_rank).otherwise(
            random_rank
        )

    best = ends.groupBy("vertex").agg(
        F.min_by("neighbour", rank("neighbour")).alias("best")
    )
    label = F.when(rank("best") < rank("vertex"), F.col("best")).otherwise(
        F.col("vertex")
    )
    return best.select("vertex", label.alias("name"))


def _relabel_vertices(
    pairs: DataFrame, names: DataFrame, column: str, other: str, hot: skew.HotKeys
) -> DataFrame:
    """Replace the vertex in `column` with its label from `names`, if it has one."""
    lookup = names.selectExpr(f"vertex AS {column}", "name AS _new")
    joined = skew.join(pairs, lookup, [column], "left", spread_by=[other], hot=hot)
    return joined.selectExpr(other, f"coalesce(_new, {column}) AS {column}")


def follow_to_cycles(links: DataFrame) -> DataFrame:
    """Find the cycle that each `node` reaches by repeatedly following its single `successor`.

    Every successor must itself be a node, so every path ends in a cycle. Returns `node`, `hub` (the
    lowest node on that cycle) and `hops` (the distance to the cycle). Pointer doubling doubles the
    path length in each iteration. `links` is read several times, so it should be materialized.
    """
    links = links.select("node", "successor")
    paths = links.selectExpr("node", "successor AS target", "node AS lowest")
    prev_target_count = None
    while True:
        paths = _double_pointers(
            paths,
            "least(near.lowest, far.lowest) AS lowest",
            changed="far.lowest < near.lowest",
        )
        targets = paths.selectExpr("target AS node").distinct()
        counts = (
            paths.join(targets, "node")
            .selectExpr("count(1)", "count_if(changed)")
            .first()
        )
        # Once the target set stops shrinking, it contains exactly the nodes on cycles. Once
        # doubling lowers none of their minimums, each minimum covers its entire cycle.
        if counts[0] == prev_target_count and not counts[1]:
            break
        prev_target_count = counts[0]

    cycles = paths.join(targets, "node").selectExpr("node", "lowest AS hub")
    paths = links.join(cycles, "node", "left").selectExpr(
        "node", "if(hub IS NULL, successor, node) AS target", "int(hub IS NULL) AS hops"
    )
    while True:
        paths = _double_pointers(
            paths, "near.hops + far.hops AS hops", changed="far.hops > 0"
        )
        if paths.filter("changed").isEmpty():
            break
    hubs = cycles.withColumnRenamed("node", "target")
    return paths.join(hubs, "target").select("node", "hub", "hops")


def _double_pointers(paths: DataFrame, combine_expr: str, changed: str) -> DataFrame:
    """Extend each path (`near`) with the path that starts at its target (`far`)."""
    joined = paths.alias("near").join(
        paths.alias("far"), F.expr("near.target = far.node")
    )
    extended = joined.selectExpr(
        "near.node", "far.target", combine_expr, f"{changed} AS changed"
    )
    return scratch.materialize(extended, "walks")
