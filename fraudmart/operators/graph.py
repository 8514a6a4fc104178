"""Iterative graph algorithms implemented as joins and aggregations.

No step collects a node's neighbours into one row or task, so high-degree nodes are not a
bottleneck. Intermediate results are written to the shared checkpoint directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from fraudmart.operators.joins import skew_join
from fraudmart.scratch import materialize

_STEPS_PER_CHECKPOINT = 5
_DOUBLINGS_PER_CHECKPOINT = 2
_ITERATIONS_PER_CHECKPOINT = 10
_LINKS_PER_SALT = 50_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (``node``, ``neighbour``) together with its reverse."""
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``: the smallest node it can reach.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They never add edges, and they halve the length of long chains.
    """
    edges = materialize(
        edges.filter("node <> neighbour")
        .selectExpr(
            "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    members = edges.selectExpr(
        "explode(array(node, neighbour)) AS node", "neighbour AS component"
    )
    return members.distinct()


def _with_min_neighbour(df: DataFrame, edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(expr("min(neighbour) AS lowest"))
    return skew_join(df, min_neighbours, "node", "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint's neighbourhood.

    Edges must point from the larger node to the smaller one.
    """
    reversed_edges = edges.selectExpr("neighbour AS node", "node AS higher")
    return _with_min_neighbour(reversed_edges, edges).selectExpr(
        "higher AS node", "coalesce(lowest, node) AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    return (
        _with_min_neighbour(edges, edges)
        .selectExpr(
            "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("bool_or(neighbour < node) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the ``distance`` from it.

    ``edges`` are directed (``node``, ``neighbour``, ``cost``) with no negative cost, and
    ``sources`` has one row per ``node``. Ties go to the smallest source. Only nodes whose route
    just improved are expanded, until convergence. If the search does not converge quickly,
    shortcut edges are added along all unbranched chains, so that the iteration count depends on
    the number of branch points on a path rather than its length.
    """
    edges = materialize(edges)
    best_routes = materialize(
        sources.selectExpr(
            "node", "0L AS distance", "node AS source", "true AS improved"
        )
    )
    best_routes = _expand_frontier(best_routes, best_routes, edges)
    if not best_routes.filter("improved").isEmpty():
        edges = edges.unionByName(
            _build_chain_shortcuts(edges, best_routes.select("node"))
        )
    while not (frontier := best_routes.filter("improved")).isEmpty():
        best_routes = _expand_frontier(best_routes, frontier, edges)
    return best_routes.selectExpr("node", "CAST(distance AS INT) AS distance", "source")


def _expand_frontier(
    best_routes: DataFrame, frontier: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the best routes after a few more hops, marking the last hop's as ``improved``."""
    routes = best_routes.withColumn("improved", lit(False))
    for steps_left in reversed(range(_STEPS_PER_CHECKPOINT)):
        frontier = _select_shortest_routes(
            skew_join(edges, frontier, "node").selectExpr(
                "neighbour AS node", "distance + cost AS distance", "source", "improved"
            )
        )
        routes = routes.unionByName(
            frontier.withColumn("improved", lit(not steps_left))
        )
    return materialize(_select_shortest_routes(routes))


def _build_chain_shortcuts(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Build an edge from each end of an unbranched, unvisited chain to every node along it.

    Each edge starts as its own path and is extended backwards by pointer doubling until it begins
    at a chain end. There are thus never more shortcuts than edges, and a chain of n edges takes
    log n joins. A leaf node attached to a chain does not count as a branch.
    """
    distinct_edges = edges.groupBy("node", "neighbour").agg(
        expr("CAST(min(cost) AS BIGINT) AS cost")
    )
    leaves = distinct_edges.groupBy("node").count().filter("count = 1")
    distinct_edges = skew_join(distinct_edges, leaves, "node", "anti")
    chain_nodes = (
        distinct_edges.groupBy("neighbour")
        .agg(F.min("node"), F.max("node"), count("*"))
        .toDF("node", "one", "other", "ways_in")
        .filter("ways_in = 2")
        .join(reached, "node", "anti")
    )
    predecessor_edge = (
        "struct(if(neighbour = one, other, one) AS node, node AS neighbour)"
    )
    paths = materialize(
        skew_join(distinct_edges, chain_nodes, "node", "left").selectExpr(
            "struct(node, neighbour) AS last_link",
            "node",
            "cost",
            f"if(neighbour IN (one, other), {predecessor_edge}, NULL) AS link_before",
        )
    )
    # A path longer than all unfinished paths combined is looping in a cycle with no entry point.
    length = 1
    max_length = paths.filter("link_before IS NOT NULL").count()
    while (
        length <= max_length and not paths.filter("link_before IS NOT NULL").isEmpty()
    ):
        for _ in range(_DOUBLINGS_PER_CHECKPOINT):
            predecessors = paths.selectExpr(
                "last_link AS link_before", "struct(*) AS before"
            )
            doubled = skew_join(paths, predecessors, "link_before").selectExpr(
                "last_link",
                "before.node",
                "cost + before.cost AS cost",
                "before.link_before",
            )
            paths = paths.filter("link_before IS NULL").unionByName(doubled)
            length = 2 * length
        paths = materialize(paths)
    return paths.filter("node <> last_link.node").select(
        "node", "last_link.neighbour", "cost"
    )


def _select_shortest_routes(routes: DataFrame) -> DataFrame:
    shortest = expr("min(struct(distance, source, improved)) AS route")
    return routes.groupBy("node").agg(shortest).select("node", "route.*")


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute a personalised PageRank ``score`` per ``node`` of distinct, undirected ``edges``.

    The ``seeds``, one row per ``node``, share an initial score of 1. Edges are the large side of
    the join, so they are encoded as integer IDs and shuffled once for all iterations between
    checkpoints. A node's edges are salted in proportion to its degree, and its score is replicated
    to each salt.
    """
    initial_score = f"1D / {seeds.count() or 1} AS start"
    nodes = materialize(
        symmetrize_edges(edges)
        .selectExpr("node", "1 AS degree", "0D AS start")
        .unionByName(seeds.selectExpr("node", "0 AS degree", initial_score))
        .groupBy("node")
        .agg(expr("sum(degree) AS degree"), expr("max(start) AS start"))
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS id",
            f"ceil(degree / {_LINKS_PER_SALT}) AS salts",
        )
    )
    encoded_edges = edges
    for endpoint in ("node", "neighbour"):
        node_ids = nodes.selectExpr(
            f"node AS {endpoint}", "struct(id, salts) AS number"
        )
        encoded_edges = (
            skew_join(encoded_edges, node_ids, endpoint)
            .drop(endpoint)
            .withColumnRenamed("number", endpoint)
        )
    salted_edges = symmetrize_edges(materialize(encoded_edges)).selectExpr(
        "node.id",
        "pmod(xxhash64(neighbour.id), node.salts) AS salt",
        "neighbour.id AS target",
    )

    scores = nodes.withColumn("score", col("start"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        contributions = scores.selectExpr(
            "id", "explode(sequence(0, salts - 1)) AS salt", "score / degree AS share"
        )
        incoming_scores = (
            salted_edges.join(contributions, ["id", "salt"])
            .groupBy(expr("target AS id"))
            .agg(expr("sum(share) AS received"))
        )
        score = expr(f"(1 - {damping}D) * start + {damping}D * received")
        scores = nodes.join(incoming_scores, "id").withColumn("score", score)
    return scores.select("node", "score")
