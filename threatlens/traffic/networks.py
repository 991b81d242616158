"""Graph analysis of source IPs linked by shared payloads or user agents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions.addresses import is_ipv4
from threatlens.functions.requests import as_flag, is_attack
from threatlens.operators.components import EDGES_PER_TASK, connected_components
from threatlens.operators.salting import SaltedRows
from threatlens.sources.workspace import materialize

STEPS_PER_CHECKPOINT = 3


def injection_crews(
    events: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Cluster SQL injection attackers that are linked, directly or transitively, by identical payloads.

    The graph is bipartite, with IPs and payloads as nodes. A payload shared by a million IPs therefore
    adds a million edges rather than one for every pair of IPs.
    """
    sqli_events = events.filter(
        (F.col("attack_type") == "SQLi")
        & F.col("url_path").contains("?")
        & is_ipv4("source_ip")
    )
    # Hash payloads because they can be long. The "?" prefix distinguishes them from IPs, which never contain one.
    edges = sqli_events.selectExpr(
        "source_ip AS a", "concat('?', sha2(url_path, 256)) AS b"
    ).distinct()
    nodes = connected_components(edges, edges_per_task).selectExpr(
        "component", "if(contains(node, '?'), NULL, node) AS source_ip"
    )
    clusters = nodes.groupBy("component").agg(
        F.min("source_ip").alias("crew_id"),
        F.count("source_ip").alias("n_members"),
        F.count_if(F.isnull("source_ip")).alias("n_payloads"),
    )
    salted_members = SaltedRows(
        nodes.filter(F.isnotnull("source_ip")), ["component"], spread_by="source_ip"
    )
    return salted_members.join(clusters).drop("component")


def propagate_risk_scores(
    events: DataFrame, n_steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Propagate risk scores from known attackers to source IPs that share their user agents.

    In each step, a user agent gets the mean score of its IPs. Each IP then gets a weighted average of its
    user agents' mean score and its own initial score: 1 for a known attacker, otherwise 0.
    """
    ip_agent_pairs = materialize(
        events.filter("source_ip != ''")
        .groupBy("source_ip", F.expr("nullif(user_agent, '')").alias("agent"))
        .agg(F.max(as_flag(is_attack())).alias("attacked"))
    )
    source_stats = ip_agent_pairs.groupBy("source_ip").agg(
        F.max("attacked").alias("start"), F.count("agent").alias("n_agents")
    )
    edges = materialize(
        SaltedRows(
            ip_agent_pairs.filter(F.isnotnull("agent")),
            ["source_ip"],
            spread_by="agent",
        ).join(source_stats)
    )

    # Most IPs have a single user agent. The update is linear, so those with the same agent can be
    # collapsed into one weighted node, which also removes most edges from high-degree agents.
    node_id = F.expr(
        "if(n_agents = 1, concat('agent ', agent), concat('address ', source_ip))"
    )
    weighted_edges = materialize(
        edges.groupBy(node_id.alias("node"), "agent").agg(
            F.count("*").alias("weight"), F.avg("start").alias("start")
        )
    )
    edges_by_agent = SaltedRows(weighted_edges, ["agent"], spread_by="node")
    edges_by_node = SaltedRows(weighted_edges, ["node"], spread_by="agent")
    damped_score = (1 - damping) * F.max("start") + damping * F.avg("agent_value")

    agent_scores = _compute_user_agent_means(
        weighted_edges.withColumn("value", F.col("start"))
    )
    for step in range(1, n_steps):
        node_scores = (
            edges_by_agent.join(agent_scores)
            .groupBy("node")
            .agg(damped_score.alias("value"))
        )
        agent_scores = _compute_user_agent_means(edges_by_node.join(node_scores))
        if step % STEPS_PER_CHECKPOINT == 0:
            agent_scores = materialize(agent_scores)
    return (
        SaltedRows(edges, ["agent"], spread_by="source_ip")
        .join(agent_scores)
        .groupBy("source_ip")
        .agg(
            (F.max("start") == 1).alias("is_known"),
            F.count("*").alias("n_agents"),
            damped_score.alias("suspicion"),
        )
    )


def _compute_user_agent_means(edges: DataFrame) -> DataFrame:
    return edges.groupBy("agent").agg(
        F.expr("sum(value * weight) / sum(weight)").alias("agent_value")
    )
