"""Detect licences by sentence matching (based on German, Manabe and Inoue, ASE 2010).

Each text is split into sentences. Sentences containing a legal keyword are normalised and mapped to
the ID of the pattern they match. Ordered rules are then matched against the sequence of IDs. The scan
uses only row-level column expressions, so it needs no shuffle or Python UDF.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.llm.license_rules import (
    CATEGORIES,
    LEGAL_WORDS,
    RULES,
    SENTENCES,
    UNKNOWN_SENTENCE,
    Rule,
)

UNKNOWN = "Unknown"

_COMMENT_MARKERS = r"(?m)^[ \t]*+(?:/[/*]++|\*++/?|#++|--++|;++|<!--)"

# Split on terminal punctuation (except after abbreviations), a line-ending colon, a blank line or a new tag line.
# Other line breaks are not sentence boundaries because licence texts are hard-wrapped.
_SENTENCE_END = (
    r"[.!?](?<!\bv\.|\bver\.|\binc\.|\bltd\.|\bcorp\.)\s|:[ \t\r]*+\n"
    r"|\n[ \t\r]*+(?=\n|licen[cs]e:|spdx-|copyright [(©\d])"
)

# (pattern, replacement) pairs, applied in order to a lowercase sentence.
_NORMALISATION = (
    (r"licenc", "licens"),
    (r"(?<!\d)\.|\.(?!\d)|[^a-z0-9.]", " "),
    (r"(?:\b|(?<=gpl))v(?:er)? *+(?=\d)", " version "),
    (r" {2,}", " "),
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = RULES,
    keywords: Sequence[str] = LEGAL_WORDS,
) -> DataFrame:
    """Scan the full ``text`` of each document and add licence columns.

    - ``license_sentences``: the IDs of its legal sentences, in order
    - ``licenses``: the distinct matched licences, in order of first appearance
    - ``license_category``: the most restrictive matched category; ``unknown`` if there are legal
      sentences but no rule matches; ``none`` if there are no legal sentences, as with null or empty text

    Returns one row per input row, including duplicates; empty input yields empty output. Existing
    columns are preserved, except that any with the names above are overwritten.
    """
    # The explode generator stops the optimizer from inlining the scan into every expression that uses its result.
    tagged = docs.withColumn(
        "license_sentences",
        F.explode(F.array(_extract_sentence_ids(sentence_patterns, keywords))),
    )
    matched = tagged.withColumn(
        "licenses", _match_rules(F.col("license_sentences"), rules)
    )
    return matched.withColumn("license_category", _resolve_category(rules))


def normalise(sentence: Column) -> Column:
    """Normalise a lowercase sentence to the form the sentence patterns expect."""
    return F.trim(
        reduce(
            lambda text, step: F.regexp_replace(text, *step), _NORMALISATION, sentence
        )
    )


def _extract_sentence_ids(
    sentence_patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    def has_keyword(text: Column) -> Column:
        return reduce(or_, map(text.contains, keywords))

    def classify_sentence(sentence: Column) -> Column:
        patterns = {**sentence_patterns, UNKNOWN: UNKNOWN_SENTENCE}
        return F.coalesce(
            *(
                F.when(sentence.rlike(pattern), name)
                for name, pattern in patterns.items()
            )
        )

    def split_and_classify(text: Column) -> Column:
        candidates = F.filter(
            F.split(F.regexp_replace(text, _COMMENT_MARKERS, ""), _SENTENCE_END),
            has_keyword,
        )
        return F.array_compact(
            F.transform(F.transform(candidates, normalise), classify_sentence)
        )

    # Most texts contain no legal keyword, so filter first to skip sentence splitting for them.
    return F.flatten(
        F.transform(F.filter(F.array(F.lower("text")), has_keyword), split_and_classify)
    )


def _match_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Apply the rules in order, rewriting ``<A><B>`` to ``{licence}``, then extract the distinct licences."""
    rewrites = F.array(
        *(F.lit([_build_rule_pattern(rule), f"{{{rule.license}}}"]) for rule in rules)
    )
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    rewritten = F.aggregate(
        rewrites, sequence, lambda text, rule: F.regexp_replace(text, rule[0], rule[1])
    )
    licenses = F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\{(.+?)\}")))
    return F.when(F.size(sentence_ids) > 0, licenses).otherwise(F.array())


def _build_rule_pattern(rule: Rule) -> str:
    def build_term_pattern(term: str) -> str:
        pattern = "".join(
            f"<{re.escape(name)}>" for name in term.removesuffix("?").split("+")
        )
        return f"(?:{pattern})?" if term.endswith("?") else pattern

    return "".join(map(build_term_pattern, rule.sentences.split()))


def _resolve_category(rules: Sequence[Rule]) -> Column:
    licenses = {
        category: [rule.license for rule in rules if rule.category == category]
        for category in CATEGORIES
    }
    cases = (
        F.when(F.arrays_overlap("licenses", F.lit(ids)), category)
        for category, ids in licenses.items()
        if ids
    )
    return F.coalesce(
        *cases, F.when(F.size("license_sentences") > 0, "unknown"), F.lit("none")
    )
