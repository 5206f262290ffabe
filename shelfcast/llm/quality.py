"""Quality filtering with a short-circuit rule cascade, ordered by rejection rate per unit cost."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import with_struct_fields
from shelfcast.llm.quality_rules import RULES, QualityRule, TextMetrics
from shelfcast.llm.workers import Columns, as_bytes, map_chunks, make_text_udf


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its estimated cost in `seconds` per text and its rejection rate on the texts that reach it."""

    rule: QualityRule
    seconds: float
    rejection_rate: float


@dataclass(frozen=True)
class RuleCascade:
    """Rules in execution order. Order affects cost and which rule is reported, but not which documents are kept."""

    steps: tuple[CascadeStep, ...]

    def first_rejection(self, metrics: TextMetrics) -> str | None:
        return next(
            (step.rule.name for step in self.steps if step.rule.rejects(metrics)), None
        )

    def judge(
        self,
        docs: DataFrame,
        extra_metrics: Mapping[str, Callable[[TextMetrics], int]] | None = None,
    ) -> DataFrame:
        """Add a `kept` flag and `rejected_by`, the first rule to reject the document. Later rules are skipped.

        Each function in `extra_metrics` adds a bigint column for every document and shares cached metrics with the rules.
        Null text is treated as empty, and each row is evaluated independently, including duplicates.
        """
        extra_metrics = dict(extra_metrics or {})

        def evaluate_batch(texts: pa.Array) -> Columns:
            rows = []
            for metrics in map(TextMetrics, as_bytes(texts)):
                rejected_by = self.first_rejection(metrics)
                rows.append(
                    (
                        rejected_by is None,
                        rejected_by,
                        *(
                            int(metric_fn(metrics))
                            for metric_fn in extra_metrics.values()
                        ),
                    )
                )
            return list(zip(*rows))

        schema = ", ".join(
            [
                "kept boolean, rejected_by string",
                *(f"{name} bigint" for name in extra_metrics),
            ]
        )
        return with_struct_fields(
            docs, make_text_udf(docs.sparkSession, evaluate_batch, schema)("text")
        )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = 2000,
    seed: int = 42,
) -> RuleCascade:
    """Profile every rule on about `sample_size` documents and order the rules by rejections per second.

    Rules overlap, so each step greedily picks the best rule for the documents that passed the earlier steps.
    Ties go to the cheaper rule. If there are no documents, the input order is preserved.
    """
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    profiles = map_chunks(
        docs.select("text").sample(fraction, seed),
        lambda chunk: list(
            zip(*(_profile_rules(rules, text) for text in as_bytes(chunk["text"])))
        ),
        "rejected array<boolean>, seconds array<double>",
    )
    total_seconds = F.array(
        *(F.sum(F.col("seconds")[index]) for index in range(len(rules)))
    )
    outcomes = (
        profiles.groupBy("rejected")
        .agg(F.count("*").alias("texts"), total_seconds.alias("seconds"))
        .collect()
    )
    n_sampled = max(sum(outcome.texts for outcome in outcomes), 1)
    costs = {
        index: sum(outcome.seconds[index] for outcome in outcomes) / n_sampled
        for index in range(len(rules))
    }

    steps = []
    while costs:
        n_remaining = max(sum(outcome.texts for outcome in outcomes), 1)
        rejection_rates = {
            index: sum(o.texts for o in outcomes if o.rejected[index]) / n_remaining
            for index in costs
        }
        best_index = max(
            costs,
            key=lambda index: (
                rejection_rates[index] / max(costs[index], 1e-9),
                -costs[index],
            ),
        )
        steps.append(
            CascadeStep(
                rules[best_index], costs.pop(best_index), rejection_rates[best_index]
            )
        )
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[best_index]]
    return RuleCascade(tuple(steps))


def _profile_rules(
    rules: Sequence[QualityRule], content: bytes
) -> tuple[list[bool], list[float]]:
    """Evaluate and time each rule on a fresh `TextMetrics`, so cached metrics do not hide its cost."""
    rejected, seconds = [], []
    for rule in rules:
        start_time = time.perf_counter()
        rejected.append(bool(rule.rejects(TextMetrics(content))))
        seconds.append(time.perf_counter() - start_time)
    return rejected, seconds
