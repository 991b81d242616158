"""Detect attacks with signature rules, without a model."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.defaults import NORMAL
from threatlens.functions.requests import (
    LOGIN_PATH,
    UNAUTHORIZED,
    as_flag,
    is_attack,
    is_normal,
)
from threatlens.sources.workspace import materialize

# SQL fragments that indicate an injection attempt.
INJECTION_FRAGMENTS = ("' OR ", "' --", "DROP TABLE", "UNION SELECT")

# The log fields used in rule conditions.
TESTED_FIELDS = ("http_method", "url_path", "user_agent", "response_status")

# Maximum number of rules fetched and compiled into a single query plan.
RULES_PER_PASS = 1_000


@dataclass(frozen=True)
class Rule:
    """Assigns its signature to requests that meet all of its conditions. Strings are matched literally."""

    signature: str
    http_method: str | None = None
    path_equals: str | None = None
    path_contains: str | None = None
    agent_prefix: str | None = None
    response_status: int | None = None
    rule_id: int | None = None

    def matches(self) -> Column:
        """Return whether a request meets all conditions; never true if a tested field is null."""
        predicates = (
            (self.http_method, lambda value: F.col("http_method") == value),
            (self.response_status, lambda value: F.col("response_status") == value),
            (self.path_equals, lambda value: F.col("url_path") == value),
            (self.agent_prefix, lambda value: F.col("user_agent").startswith(value)),
            (self.path_contains, lambda value: F.col("url_path").contains(value)),
        )
        conditions = [
            predicate(value) for value, predicate in predicates if value is not None
        ]
        return reduce(and_, conditions) if conditions else F.lit(True)

    def identity(self) -> Column:
        """Return the rule's ``rule_id`` and ``signature`` as a struct."""
        return F.struct(
            F.lit(self.rule_id).alias("rule_id"),
            F.lit(self.signature).alias("signature"),
        )


# Typical signatures of the three known attack types, most specific first. A plain GET of the root path is
# weak evidence in production, so real deployments should supply their own rules.
DEFAULT_RULES = (
    Rule("SQLi", agent_prefix="sqlmap"),
    *(Rule("SQLi", path_contains=fragment) for fragment in INJECTION_FRAGMENTS),
    Rule(
        "Brute Force",
        http_method="POST",
        path_equals=LOGIN_PATH,
        response_status=UNAUTHORIZED,
    ),
    Rule("DDoS", http_method="GET", path_equals="/"),
)


def tag_attack_signature(
    events: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add the ``signature`` of the first matching rule (``Normal`` if none matches) and ``is_attack``."""
    signature = F.coalesce(
        *(F.when(rule.matches(), rule.signature) for rule in rules), F.lit(NORMAL)
    )
    return events.withColumn("signature", signature).withColumn(
        "is_attack", as_flag(F.col("signature") != NORMAL)
    )


def with_matching_rules(
    events: DataFrame, rules: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Add ``matches``: the ``rule_id`` and ``signature`` of each matching rule, in ascending ``priority`` order.

    Rules are compiled to column expressions, so the events are neither joined nor shuffled. Large
    rule tables are fetched and applied in batches.
    """
    sorted_rules = (
        rules.orderBy("priority", "rule_id").drop("priority").toLocalIterator()
    )
    matched = events.withColumn(
        "matches", F.array().cast("array<struct<rule_id: bigint, signature: string>>")
    )
    is_first_pass = True
    while batch := [
        Rule(**row.asDict()) for row in islice(sorted_rules, rules_per_pass)
    ]:
        batch_matches = F.array_compact(
            F.array(*(F.when(rule.matches(), rule.identity()) for rule in batch))
        )
        matched = (matched if is_first_pass else materialize(matched)).withColumn(
            "matches", F.concat("matches", batch_matches)
        )
        is_first_pass = False
    return matched


def apply_rules(
    events: DataFrame, rules: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Add ``n_matches`` and the top-ranked match's ``rule_id`` and ``signature`` (``Normal`` if none matches)."""
    top_match = F.get("matches", 0)
    return with_matching_rules(events, rules, rules_per_pass).select(
        *events.columns,
        F.size("matches").cast("bigint").alias("n_matches"),
        top_match["rule_id"].alias("rule_id"),
        F.coalesce(top_match["signature"], F.lit(NORMAL)).alias("signature"),
    )


def audit_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each rule's matches and top-ranked matches, splitting the latter into attack and normal traffic.

    ``status`` is ``unused`` if the rule matches nothing, ``shadowed`` if a higher-ranked rule always
    takes precedence, and ``active`` otherwise.
    """
    is_top_match = F.col("place") == 0
    # Use an outer explode: for an inner one, Spark would add a filter that re-evaluates every rule.
    counts = (
        with_matching_rules(events.select(*TESTED_FIELDS, "attack_type"), rules)
        .select(
            "attack_type",
            F.posexplode_outer("matches.rule_id").alias("place", "rule_id"),
        )
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("n_matched"),
            F.count_if(is_top_match).alias("n_decided"),
            F.count_if(is_top_match & is_attack()).alias("n_attacks"),
            F.count_if(is_top_match & is_normal()).alias("n_normal"),
        )
    )
    status = (
        F.when(F.col("n_matched") == 0, "unused")
        .when(F.col("n_decided") == 0, "shadowed")
        .otherwise("active")
    )
    return (
        rules.select("rule_id", "signature")
        .join(counts, "rule_id", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def decode_printable(path: Column) -> Column:
    """Decode one layer of URL encoding for printable ASCII. Other or malformed escapes are left unchanged."""
    return F.url_decode(
        F.regexp_replace(path, "%(?![2-6][0-9A-Fa-f]|7[0-9A-Ea-e])", "%25")
    )


def scan_injections(
    events: DataFrame, fragments: Sequence[str] = INJECTION_FRAGMENTS, layers: int = 2
) -> DataFrame:
    """Return the events whose URL-decoded path contains an injection fragment, ignoring case.

    Adds ``decoded_path``, the first matching ``fragment``, and ``was_hidden``: whether a literal search
    of the raw path would have missed it.
    """
    raw = decoded = F.col("url_path")
    for _ in range(layers):
        decoded = decode_printable(decoded)
    decoded = F.when(raw.contains("%") | raw.contains("+"), decoded).otherwise(raw)
    fragment_pattern = "|".join(map(re.escape, fragments))
    matches = (
        F.when(F.col("decoded_path").contains(fragment.lower()), fragment.lower())
        for fragment in fragments
    )
    return (
        events.filter(decoded.rlike(f"(?i){fragment_pattern}"))
        .withColumn(
            "decoded_path", F.translate(decoded, ascii_uppercase, ascii_lowercase)
        )
        .withColumns(
            {
                "fragment": F.coalesce(*matches),
                "was_hidden": ~raw.rlike(fragment_pattern),
            }
        )
    )
