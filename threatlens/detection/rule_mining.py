"""Mine signature rules from labelled traffic.

Candidate rules are not evaluated against requests one by one. Each distinct request is exploded into the
few rules it would match, and a single aggregation counts all candidates. Paths have high cardinality,
so a path is only a candidate if it has enough attacks to produce a qualifying rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.defaults import ATTACK_TYPES
from threatlens.detection.signatures import TESTED_FIELDS, with_matching_rules
from threatlens.functions.requests import attack_label, is_attack
from threatlens.operators.lookup import Lookup
from threatlens.operators.ranking import global_row_number
from threatlens.schemas import RULE_FIELDS
from threatlens.sources.commits import publish_table
from threatlens.sources.workspace import materialize

CONDITIONS = ("http_method", "path_equals", "agent_prefix", "response_status")

# Proposed rules have the lowest precedence, so user-defined rules are applied first.
PROPOSED_PRIORITY = 2**31 - 1


def mine_rules(
    events: DataFrame,
    rules: DataFrame,
    min_hits: int = 10,
    min_precision_percent: int = 90,
) -> DataFrame:
    """Return the most general rules that identify an attack type by method, path, user agent and status.

    ``n_matched`` counts the labelled events a rule matches, ``n_hits`` those labelled with its ``signature``,
    and ``n_new`` the hits not matched by the existing ``rules``. A qualifying rule is dropped if a rule
    with a subset of its conditions, or a shorter agent prefix, also qualifies.
    """
    request_counts = (
        events.filter(F.isnotnull(attack_label()))
        .groupBy(*TESTED_FIELDS, "attack_type")
        .count()
    )
    is_new = is_attack() & (F.size("matches") == 0)
    requests = materialize(
        with_matching_rules(request_counts, rules)
        .withColumn("is_new", is_new)
        .drop("matches")
    )
    cross_path_counts = materialize(_aggregate_across_paths(requests))
    prefixes = _build_agent_prefix_lookup(cross_path_counts)
    # Cross-path totals count towards rules without a path; per-path rows count only towards rules with one.
    request_groups = cross_path_counts.unionByName(
        _filter_to_attacked_paths(requests, min_hits)
    )
    matched = _with_matched_rules(request_groups, prefixes).filter(
        "rule.path_equals <=> url_path"
    )

    def aggregate_hits(signature: str) -> Column:
        hits = F.when(F.col("attack_type") == signature, F.col("count"))
        return F.struct(
            F.lit(signature).alias("signature"),
            F.sum(hits).alias("n_hits"),
            F.sum(F.when(F.col("is_new"), hits).otherwise(0)).alias("n_new"),
            F.bool_or(
                F.isnotnull(hits)
                & F.expr("(rule.agent_prefix = user_agent) IS NOT FALSE")
            ).alias("is_seen"),
        )

    qualifying_rules = materialize(
        matched.groupBy("rule")
        .agg(
            F.sum("count").alias("n_matched"),
            F.array(*map(aggregate_hits, ATTACK_TYPES)).alias("tallies"),
        )
        .select("rule", "n_matched", F.inline("tallies"))
        .filter(
            f"is_seen AND n_hits >= {min_hits} AND 100 * n_hits >= {min_precision_percent} * n_matched"
        )
    )
    general_rules = qualifying_rules.join(
        _find_subsumed_rules(qualifying_rules, prefixes), ["signature", "rule"], "anti"
    )
    return general_rules.select(
        "signature",
        "rule.*",
        "n_matched",
        "n_hits",
        F.zeroifnull("n_new").alias("n_new"),
    )


def propose_rules(mined: DataFrame, rules: DataFrame, location: str) -> DataFrame:
    """Write mined rules as a rule table, assigning IDs after the existing rules in descending ``n_new`` order."""
    max_rule_id = rules.agg(F.max("rule_id")).first()[0] or 0
    numbered = global_row_number(
        mined, [F.desc("n_new"), "signature", *CONDITIONS], "place"
    )
    extra_columns = {
        "rule_id": F.col("place") + max_rule_id,
        "priority": F.lit(PROPOSED_PRIORITY),
        "path_contains": F.lit(None).cast("string"),
    }
    return publish_table(
        numbered.withColumns(extra_columns).select(*RULE_FIELDS), location
    )


def _aggregate_across_paths(requests: DataFrame) -> DataFrame:
    """Sum request counts across all paths, setting ``url_path`` to null."""
    without_path = requests.withColumn("url_path", F.lit(None).cast("string"))
    return without_path.groupBy(*TESTED_FIELDS, "attack_type", "is_new").agg(
        F.sum("count").alias("count")
    )


def _filter_to_attacked_paths(requests: DataFrame, min_hits: int) -> DataFrame:
    """Keep requests to paths with at least ``min_hits`` attacks of one type. Rules on other paths cannot qualify."""
    attacks = (
        requests.filter(is_attack())
        .groupBy("url_path", "attack_type")
        .agg(F.sum("count").alias("n_hits"))
    )
    paths = Lookup(attacks.filter(F.col("n_hits") >= min_hits).select("url_path"))
    return paths.join(requests, ["url_path"], "semi", spread_by="user_agent")


def _build_agent_prefix_lookup(requests: DataFrame) -> Lookup:
    """Map each user agent's digest to the ``lengths`` of its prefixes that equal an attack's full user agent.

    Only the distinct lengths of attack user agents are checked, so their number is bounded by the maximum length.
    """
    agents = materialize(
        requests.groupBy("user_agent")
        .agg(F.bool_or(is_attack()).alias("attacks"))
        .dropna()
    )
    attack_agents = agents.filter("attacks")
    lengths = sorted(
        attack_agents.agg(F.collect_set(F.length("user_agent"))).first()[0]
    )
    prefixes = (
        agents.withColumn("agent", _digest("user_agent"))
        .withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
        .filter("length <= length(user_agent)")
        .select(
            "agent", "length", _digest(F.left("user_agent", "length")).alias("start")
        )
    )
    matched = Lookup(attack_agents.select(_digest("user_agent").alias("start"))).join(
        prefixes, ["start"], spread_by="agent"
    )
    return Lookup(
        matched.groupBy("agent").agg(F.collect_list("length").alias("lengths"))
    )


def _with_matched_rules(requests: DataFrame, prefixes: Lookup) -> DataFrame:
    """Explode each request into one row per candidate ``rule`` built from its values and known agent prefixes."""
    df = prefixes.join(
        requests.withColumn("agent", _digest("user_agent")),
        ["agent"],
        "left",
        spread_by="url_path",
    )
    condition_values = {
        "http_method": F.array("http_method"),
        "path_equals": F.array("url_path"),
        "agent_prefix": F.transform(
            F.coalesce("lengths", F.array()),
            lambda length: F.left("user_agent", length),
        ),
        "response_status": F.array("response_status"),
    }
    for name, values in condition_values.items():
        df = df.withColumn(
            f"_{name}", F.explode(F.array_union(values, F.array(F.lit(None))))
        )
    rule = F.struct(*(F.col(f"_{name}").alias(name) for name in CONDITIONS))
    return df.dropna(how="all", subset=[f"_{name}" for name in CONDITIONS]).withColumn(
        "rule", rule
    )


def _find_subsumed_rules(good: DataFrame, prefixes: Lookup) -> DataFrame:
    """Return the rules subsumed by a more general qualifying rule with the same signature.

    When treated as a request, a rule is matched by exactly the rules that are at least as general.
    """
    fields = (
        F.col("rule")[condition].alias(field)
        for condition, field in zip(CONDITIONS, TESTED_FIELDS)
    )
    generalized = _with_matched_rules(
        good.select("signature", F.col("rule").alias("own"), *fields), prefixes
    )
    rule_lookup = Lookup(good.select("signature", "rule"))
    subsumed = rule_lookup.join(
        generalized.filter("rule != own"),
        ["signature", "rule"],
        "semi",
        spread_by="own",
    )
    return subsumed.select("signature", F.col("own").alias("rule"))


def _digest(text: Column | str) -> Column:
    return F.sha2(text, 256)
