"""Detect and redact PII using weak supervision (Ratner et al., "Data Programming", 2016).

Finders generate candidate spans, and regex, gazetteer and context labelers vote on each. A single
aggregation counts the vote patterns across the corpus. Expectation-maximisation estimates each labeler's
reliability from these counts, and the resulting probabilistic labels train the final span classifier.

All text processing uses row-level column expressions, so texts are not shuffled and no Python runs
on executors. Only the pattern counts are collected, and their number is bounded by the labelers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.llm.arrays import let, prefix_scan
from threatlens.llm.batches import sanitize_text
from threatlens.llm.label_model import LabelModel
from threatlens.llm.pii_labelers import FINDERS, SPAN_FEATURES, SpanFinder

_CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class PiiModel:
    """PII detector holding the labeler reliabilities and span classifier weights for each finder.

    Texts are never truncated, and null or empty texts have no spans. Each input row produces one output
    row, including duplicates. A model fitted on an empty table falls back to the labelers' initial rates.
    """

    finders: Sequence[SpanFinder]
    label_models: Sequence[LabelModel]
    classifiers: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls, docs: DataFrame, finders: Sequence[SpanFinder] = FINDERS
    ) -> "PiiModel":
        """Fit the model on all candidate spans in the ``text`` column."""
        spans = docs.select(F.inline(_find_candidate_spans(finders)))
        pattern_counts = sorted(
            spans.groupBy("finder", "signals").agg(F.count("*").alias("n")).collect()
        )
        label_models, classifiers = [], []
        for finder_id, finder in enumerate(finders):
            rows, n_votes = [
                row for row in pattern_counts if row.finder == finder_id
            ], len(finder.labelers)
            signals = np.array([row.signals for row in rows], float).reshape(
                -1, n_votes + len(SPAN_FEATURES)
            )
            counts = np.array([row.n for row in rows], float)
            is_base = finder.is_base & (signals[:, 0] == 1)
            initial_rates = np.array(
                [
                    (labeler.rate_if_personal, labeler.rate_otherwise)
                    for labeler in finder.labelers
                ]
            )
            coverage = np.array([labeler.coverage for labeler in finder.labelers])
            label_models.append(
                LabelModel.fit(
                    signals[:, :n_votes], counts, is_base, initial_rates.T, coverage
                )
            )
            classifiers.append(
                label_models[-1].train_classifier(signals, counts, is_base)
            )
        return cls(finders, label_models, classifiers)

    def reliabilities(self) -> dict[tuple[str, str], tuple[float, float]]:
        """Return the firing rates on PII and non-PII spans, keyed by finder and labeler name."""
        return {
            (finder.name, labeler.name): tuple(rates)
            for finder, model in zip(self.finders, self.label_models)
            for labeler, rates in zip(finder.labelers, model.rates.T.tolist())
        }

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``spans`` (``kind``, ``start``, ``end``, ``is_base``), sorted by start and then finder.

        Offsets are zero-based code points with an exclusive end. Base spans are always kept, even if they
        overlap. Any other span is dropped if it starts inside an earlier one. Other columns pass through.
        """

        def to_output_struct(span: Column) -> Column:
            fields = (span[name].alias(name) for name in ("start", "end", "is_base"))
            return F.struct(self._kind(span).alias("kind"), *fields)

        # A generator stops the optimizer from inlining the search into every expression that uses its result.
        return docs.withColumn(
            "spans", F.explode(F.array(F.transform(self._spans(), to_output_struct)))
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in ``text`` with a tag such as ``[EMAIL]``.

        Overlapping spans are merged under the first span's tag. Null texts, texts without spans and
        all other columns are unchanged.
        """

        def replace_spans(
            spans: Column, text_bytes: Column, max_ends: Column
        ) -> Column:
            def redact_segment(span: Column, i: Column) -> Column:
                prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
                gap = F.substring(
                    text_bytes, prev_end + 1, span["byte_start"] - prev_end
                ).cast("string")
                tag = F.concat(F.lit("["), F.upper(self._kind(span)), F.lit("]"))
                return F.when(span["byte_start"] >= prev_end, F.concat(gap, tag))

            tail = F.substring(
                text_bytes, F.element_at(max_ends, -1) + 1, F.length(text_bytes)
            ).cast("string")
            return F.concat(F.array_join(F.transform(spans, redact_segment), ""), tail)

        def redact_text(spans: Column) -> Column:
            # Unlike a string, binary can be sliced at any offset without scanning from the start.
            inputs = F.struct(
                sanitize_text().cast("binary").alias("data"),
                _running_max_end(spans).alias("reach"),
            )
            redacted = let(
                inputs,
                lambda bound: replace_spans(spans, bound["data"], bound["reach"]),
            )
            return F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))

        return docs.withColumn(
            "text", F.explode(F.array(let(self._spans(), redact_text)))
        )

    def _spans(self) -> Column:
        weights = F.array(
            *(F.lit(classifier.tolist()) for classifier in self.classifiers)
        )

        def is_pii(span: Column) -> Column:
            terms = F.zip_with(
                F.array_prepend(span["signals"], True),
                weights[span["finder"]],
                _weight_if,
            )
            return span["is_base"] | (
                F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) > 0
            )

        def drop_overlapping(spans: Column) -> Column:
            def should_keep(span: Column, prev_end: Column) -> Column:
                return span["is_base"] | (
                    span["byte_start"] >= F.coalesce(prev_end, F.lit(0))
                )

            return let(
                _running_max_end(spans),
                lambda ends: F.filter(
                    spans, lambda span, i: should_keep(span, F.get(ends, i - 1))
                ),
            )

        return let(
            F.sort_array(F.filter(_find_candidate_spans(self.finders), is_pii)),
            drop_overlapping,
        )

    def _kind(self, span: Column) -> Column:
        return F.lit([finder.kind for finder in self.finders])[span["finder"]]


def _weight_if(signal: Column, weight: Column) -> Column:
    return signal.cast("int") * weight


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the spans' end byte offsets."""
    return prefix_scan(spans["byte_end"], F.greatest)


def _find_candidate_spans(finders: Sequence[SpanFinder]) -> Column:
    """Return all candidate spans in ``text``, with their offsets and signals."""
    prefilters = sorted({finder.needs for finder in finders})
    is_base = F.lit([finder.is_base for finder in finders])

    def extract_spans(text: Column, prefilter_hits: Column) -> Column:
        def run_finder(finder_id: int, finder: SpanFinder) -> Column:
            values = F.when(
                prefilter_hits[prefilters.index(finder.needs)],
                F.regexp_extract_all(text, F.lit(finder.pattern), 0),
            )
            pattern = F.lit(finder.pattern).alias("pattern")
            return F.struct(
                F.lit(finder_id).alias("finder"), pattern, values.alias("values")
            )

        matches = F.array(
            *(run_finder(finder_id, finder) for finder_id, finder in enumerate(finders))
        )
        return F.flatten(
            F.transform(
                F.filter(matches, lambda m: F.size(m["values"]) > 0),
                lambda m: _compute_match_offsets(text, m),
            )
        )

    def add_signals(span: Column) -> Column:
        votes_by_finder = (
            F.array(*(labeler.fires(span) for labeler in finder.labelers))
            for finder in finders
        )
        span_votes = F.coalesce(
            *(
                F.when(span["finder"] == i, votes)
                for i, votes in enumerate(votes_by_finder)
            )
        )
        signals = F.concat(
            span_votes, F.array(*(feature(span) for feature in SPAN_FEATURES))
        )
        return span.withField("signals", signals).dropFields("value", "before", "after")

    def scan_text(text: Column) -> Column:
        return let(
            F.array(*map(text.rlike, prefilters)),
            lambda prefilter_hits: extract_spans(text, prefilter_hits),
        )

    spans = F.transform(let(sanitize_text(), scan_text), add_signals)
    return F.transform(
        spans,
        lambda span: span.withField(
            "is_base", is_base[span["finder"]] & span["signals"][0]
        ),
    )


def _compute_match_offsets(text: Column, matches: Column) -> Column:
    """Compute the offsets of one finder's matches from the cumulative lengths of the matches and gaps."""
    values = matches["values"]

    def compute_end_offsets(gaps: Column) -> Column:
        def cumulative_sum(length_fn: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(
                    values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
                ),
                lambda a, b: a + b,
            )

        return F.struct(
            gaps.alias("gaps"),
            cumulative_sum(F.length).alias("characters"),
            cumulative_sum(F.octet_length).alias("bytes"),
        )

    def build_span(offsets: Column, value: Column, i: Column) -> Column:
        return F.struct(
            (offsets["characters"][i] - F.length(value)).alias("start"),
            matches["finder"].alias("finder"),
            offsets["characters"][i].alias("end"),
            (offsets["bytes"][i] - F.octet_length(value)).alias("byte_start"),
            offsets["bytes"][i].alias("byte_end"),
            value.alias("value"),
            F.right(offsets["gaps"][i], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(offsets["gaps"][i + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )

    offsets = let(F.split(text, matches["pattern"]), compute_end_offsets)
    return let(
        offsets,
        lambda bound: F.transform(values, lambda value, i: build_span(bound, value, i)),
    )
