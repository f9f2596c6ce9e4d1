"""Filter documents with rules whose thresholds are calibrated to bound the false rejection rate.

The labelled texts are split into tuning and holdout sets. The tuning set selects an initial
threshold for each rule. Within each stratum, all thresholds are then relaxed together until an
exact binomial bound on the holdout false rejection rate meets the target. Relaxing a threshold
never rejects more documents, so this is fixed-sequence testing, with a Bonferroni correction across
strata (Angelopoulos et al., "Learn then Test", 2021). Texts are scanned once; later stages use only
their statistics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reshelve.llm.batches import with_struct_fields
from reshelve.llm.labelled import fingerprint, filter_valid_labels
from reshelve.llm.text_statistics import text_statistics
from reshelve.operators.lookup import Lookup
from reshelve.session import materialize

BASE_REJECTION_PREDICATE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

N_THRESHOLD_STEPS = 40
OFF = N_THRESHOLD_STEPS + 1
TUNING_FRACTION = 0.25
# Tuning cost of rejecting a good document, relative to accepting a bad one.
FALSE_REJECTION_COST = 20


@dataclass(frozen=True)
class Rule:
    """Reject documents whose `value` is beyond a threshold between `strictest` and `loosest`.

    `value` is a SQL expression over the `text_statistics` counts. Null values always pass.
    """

    name: str
    value: str
    strictest: float
    loosest: float

    def grade(self) -> Column:
        """Count how many of the evenly spaced thresholds, strictest first, reject the document."""
        steps = (
            (F.expr(self.value) - self.strictest)
            / (self.loosest - self.strictest)
            * N_THRESHOLD_STEPS
        )
        return F.least(F.greatest(F.ceil(steps), F.lit(0)), F.lit(OFF)).cast("int")

    def cutoff(self, step: Column) -> Column:
        return F.when(
            step < OFF,
            self.strictest + step * (self.loosest - self.strictest) / N_THRESHOLD_STEPS,
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.02, 1.02),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.1, 0.9),
    Rule("stutters", "try_divide(n_stutters, n_words)", 0.05, 0.85),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.9),
    Rule("long_words", "try_divide(word_chars, n_words)", 8, 28),
    Rule("short_words", "try_divide(word_chars, n_words)", 3.5, 1.5),
)


@dataclass(frozen=True)
class ScreeningResult:
    """`verdicts` has one row per document, and `thresholds` has one per calibrated stratum."""

    verdicts: DataFrame
    thresholds: DataFrame


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    label: str = "quality",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> ScreeningResult:
    """Apply the fixed base rules, plus `rules` with thresholds learned from all labelled documents.

    With probability `confidence`, the learned rules reject at most `max_false_rejection` of the
    good documents (label 1) that pass the base rules, simultaneously in all strata. Strata with no
    labels, or too few to establish this bound, are filtered by the base rules only.

    `verdicts` contains `doc_id`, the `text_statistics` counts, `base_failed`, `kept` and
    `failed_rules`. `thresholds` contains `stratum`, `cutoffs` by rule (null for a disabled rule),
    `n_holdout`, `n_rejected` and `false_rejection_bound`.

    Null or empty texts fail the base rules. Null is treated as its own stratum. Null labels and
    IDs never match. Labelled examples are deduplicated by text, but duplicate input rows each get
    a verdict. Texts are not truncated, values equal to a threshold pass, and other columns are
    ignored. Empty inputs produce no verdicts and no thresholds.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1 and rules):
        raise ValueError(
            "the rate and the confidence must lie between 0 and 1, and rules be given"
        )
    projected = docs.select(
        "doc_id",
        "text",
        F.struct(F.col(stratum).alias("value")).alias("stratum"),
        fingerprint("text").alias("fingerprint"),
    )
    doc_stats = materialize(
        with_struct_fields(projected, text_statistics("text")).drop("text"), "counts"
    )
    graded = doc_stats.withColumns(
        {
            "base_failed": F.expr(BASE_REJECTION_PREDICATE),
            "grades": F.array(*(rule.grade() for rule in rules)),
        }
    )
    examples = materialize(
        graded.where("NOT base_failed")
        .join(filter_valid_labels(labels, label), "doc_id")
        .groupBy("fingerprint", "stratum", "grades")
        .agg(F.expr("avg(label) >= 0.5 AS is_good")),
        "examples",
    )
    is_tuning = F.pmod("fingerprint", F.lit(1000)) < 1000 * TUNING_FRACTION
    tuned_steps = _tune_threshold_steps(examples.where(is_tuning), len(rules))
    excess_steps = F.zip_with(
        "grades", F.lit(tuned_steps), lambda grade, step: grade - step
    )
    holdout = examples.where(~is_tuning & F.col("is_good"))
    calibrated = _calibrate_slack(
        holdout.select(
            "stratum", F.greatest(F.array_max(excess_steps), F.lit(0)).alias("slack")
        ),
        max_false_rejection,
        confidence,
    )

    slack = F.coalesce("certified.slack", F.lit(OFF))
    rule_names = F.lit([rule.name for rule in rules])
    failed_rules = F.array_compact(
        F.zip_with(rule_names, excess_steps, lambda name, e: F.when(e > slack, name))
    )
    slack_lookup = Lookup(calibrated.select("stratum", "slack"), ["stratum"])
    verdicts = (
        slack_lookup.attach(graded, "certified", spread_by=["doc_id", "fingerprint"])
        .withColumn(
            "kept", ~F.col("base_failed") & (F.array_max(excess_steps) <= slack)
        )
        .withColumn("failed_rules", failed_rules)
        .drop("stratum", "fingerprint", "grades", "certified")
    )
    cutoffs = [
        rule.cutoff(F.col("slack") + step) for rule, step in zip(rules, tuned_steps)
    ]
    thresholds = calibrated.select(
        F.col("stratum.value").alias("stratum"),
        F.map_from_arrays(rule_names, F.array(*cutoffs)).alias("cutoffs"),
        *("n_holdout", "n_rejected", "false_rejection_bound"),
    )
    return ScreeningResult(verdicts, thresholds)


def binomial_upper_bound(k: int, n: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound for `k` successes in `n` trials.

    This is the success rate at which P(X <= k) equals `alpha`.
    """
    if k >= n:
        return 1.0
    # Truncate the sum: above the observed rate, terms decay so quickly that the rest underflow.
    counts = np.arange(k, max(0, k - 40 * math.isqrt(k) - 800), -1)
    log_binom_coeff = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    low, high = k / n, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_pmf = log_binom_coeff + k * math.log(rate) + (n - k) * math.log1p(-rate)
        ratios = counts / (n - counts + 1) * (1 - rate) / rate
        is_below_bound = math.exp(log_pmf) * (1 + np.cumprod(ratios).sum()) > alpha
        low, high = (rate, high) if is_below_bound else (low, rate)
    return high


def _tune_threshold_steps(tuning_set: DataFrame, n_rules: int) -> list[int]:
    """Return each rule's median minimum-cost step, or `OFF` if disabling it costs no more."""
    grade_costs = (
        tuning_set.selectExpr("is_good", "posexplode(grades) AS (rule, grade)")
        .groupBy("rule", "grade")
        .agg(F.expr(f"sum(if(is_good, {FALSE_REJECTION_COST}, -1))"))
    )
    rejection_costs = np.zeros((n_rules, OFF + 1), np.int64)
    for rule, grade, cost in grade_costs.collect():
        rejection_costs[rule, grade] = cost
    costs = rejection_costs.sum(axis=1, keepdims=True) - rejection_costs.cumsum(axis=1)
    best_steps = [np.flatnonzero(cost == cost.min()) for cost in costs]
    return [
        OFF if OFF in steps else int(steps[len(steps) // 2]) for steps in best_steps
    ]


def _calibrate_slack(
    holdout: DataFrame, max_false_rejection: float, confidence: float
) -> DataFrame:
    """Find the smallest `slack`, in steps, that meets the false rejection target in each stratum.

    `holdout` gives the slack that each example needs to pass all rules.
    """
    slack_counts = materialize(holdout.groupBy("stratum", "slack").count(), "slack")
    strata = slack_counts.select("stratum").distinct()
    alpha = (1 - confidence) / max(strata.count(), 1)

    @F.arrow_udf(DoubleType())
    def upper_bound(n_rejected: pa.Array, n_holdout: pa.Array) -> pa.Array:
        pairs = zip(n_rejected.to_pylist(), n_holdout.to_pylist())
        return pa.array(
            [binomial_upper_bound(*pair, alpha) for pair in pairs], pa.float64()
        )

    # Window partitions stay small: each stratum is already aggregated to one row per step.
    window = Window.partitionBy("stratum")
    candidate = F.struct("slack", "n_holdout", "n_rejected", "false_rejection_bound")
    calibrated = (
        slack_counts.union(strata.selectExpr("stratum", "0", "0L"))
        .withColumn("n_holdout", F.sum("count").over(window))
        .withColumn(
            "n_rejected",
            F.col("n_holdout") - F.sum("count").over(window.orderBy("slack")),
        )
        .withColumn("false_rejection_bound", upper_bound("n_rejected", "n_holdout"))
        .groupBy("stratum")
        .agg(
            F.min(
                F.when(F.col("false_rejection_bound") <= max_false_rejection, candidate)
            ).alias("least")
        )
    )
    return materialize(
        calibrated.dropna(subset="least").select("stratum", "least.*"), "thresholds"
    )
