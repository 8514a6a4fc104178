"""Graph analytics: clients linked by shared identifiers, and cards linked by shared terminals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fraudmart.operators import graph
from fraudmart.operators.joins import skew_join
from fraudmart.rules.owners import account_holders
from fraudmart.scratch import materialize
from fraudmart.sources.feeds import MasterData


def find_shared_identifiers(master: MasterData) -> DataFrame:
    """Return one row per client and passport, phone or account shared with another client.

    Client pairs are never generated, since millions of clients can share a placeholder phone.
    Each row instead carries the identifier's client count and its min and max ``client_id``.
    """
    personal_identifiers = master.clients.selectExpr(
        "client_id",
        "stack(2, 'passport', passport_num, 'phone', phone) AS (kind, value)",
    )
    account_identifiers = account_holders(master).selectExpr(
        "client_id", "'account' AS kind", "account AS value"
    )
    client_identifiers = (
        personal_identifiers.unionByName(account_identifiers)
        .filter("client_id IS NOT NULL AND value <> ''")
        .selectExpr("client_id", "concat(kind, ':', value) AS identifier")
        .distinct()
    )
    shared_identifiers = (
        client_identifiers.groupBy("identifier")
        .agg(
            expr("count(*) AS sharers"),
            expr("min(client_id) AS first_sharer"),
            expr("max(client_id) AS last_sharer"),
        )
        .filter("sharers > 1")
    )
    return skew_join(client_identifiers, shared_identifiers, "identifier")


def find_blacklisted_clients(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return the distinct ``client_id`` values with a blacklisted passport."""
    blacklisted = skew_join(
        clients.filter("client_id IS NOT NULL"), blacklist, "passport_num", "semi"
    )
    return blacklisted.select("client_id").distinct()


def find_client_rings(master: MasterData, blacklist: DataFrame) -> DataFrame:
    """Assign linked clients to rings (connected components), with size and blacklisted count."""
    edges = find_shared_identifiers(master).selectExpr(
        "client_id AS node", "first_sharer AS neighbour"
    )
    members = graph.connected_components(edges).toDF("client_id", "ring_id")
    blacklisted = find_blacklisted_clients(master.clients, blacklist).withColumn(
        "is_listed", lit(True)
    )
    ring_stats = (
        members.join(blacklisted, "client_id", "left")
        .groupBy("ring_id")
        .agg(
            expr("count(*) AS ring_size"),
            expr("count(is_listed) AS blacklisted_members"),
        )
    )
    return skew_join(members, ring_stats, "ring_id")


def compute_blacklist_distance(master: MasterData, blacklist: DataFrame) -> DataFrame:
    """Return the nearest blacklisted client and its hop count for each client connected to one.

    An identifier shared by two clients becomes a direct edge. One shared by more becomes a hub
    node, with cost 1 on incoming edges and 0 on outgoing edges.
    """
    shared_identifiers = materialize(find_shared_identifiers(master))
    client_node = "concat('client:', client_id)"
    neighbour_node = (
        "concat('client:', if(client_id = first_sharer, last_sharer, first_sharer))"
    )
    direct_edges = shared_identifiers.filter("sharers = 2").selectExpr(
        f"{client_node} AS node", f"{neighbour_node} AS neighbour", "1 AS cost"
    )
    hub_edges = shared_identifiers.filter("sharers > 2").selectExpr(
        f"stack(2, {client_node}, identifier, 1, identifier, {client_node}, 0) AS (node, neighbour, cost)"
    )
    sources = find_blacklisted_clients(master.clients, blacklist).selectExpr(
        f"{client_node} AS node"
    )
    return (
        graph.find_nearest_sources(direct_edges.unionByName(hub_edges), sources)
        .filter(f"{_node_kind_sql('node')} = 'client'")
        .selectExpr(
            f"{_node_name_sql('node')} AS client_id",
            "distance AS hops",
            f"{_node_name_sql('source')} AS nearest_client",
        )
    )


def propagate_risk_scores(
    transactions: DataFrame,
    verdicts: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score cards and terminals by personalised PageRank seeded from cards with confirmed fraud."""
    edges = materialize(
        transactions.dropna(subset=["card_num", "terminal"])
        .join(verdicts.filter("is_fraud"), "transaction_id", "left")
        .groupBy(
            expr("concat('card:', card_num) AS node"),
            expr("concat('terminal:', terminal) AS neighbour"),
        )
        .agg(expr("bool_or(is_fraud) AS is_fraud"))
    )
    seeds = edges.filter("is_fraud").select("node").distinct()
    return graph.personalised_pagerank(edges, seeds, iterations, damping).selectExpr(
        f"{_node_kind_sql('node')} AS node_type",
        f"{_node_name_sql('node')} AS node_id",
        "score",
    )


def _node_kind_sql(node: str) -> str:
    """Return SQL that extracts the kind from a ``kind:name`` node id."""
    return f"substring_index({node}, ':', 1)"


def _node_name_sql(node: str) -> str:
    return f"substr({node}, instr({node}, ':') + 1)"
