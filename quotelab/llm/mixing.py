"""Resample a corpus to match target domain weights, using soft domain assignments.

A naive Bayes classifier, fitted on a labelled table, gives each document a posterior over the domains. Projected
gradient descent then finds a nonnegative sampling rate per document such that each domain's expected token count, the
sum of rate x tokens x posterior, matches its target in the least-squares sense. Tokens are words.
"""

import itertools
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.llm.columns import evaluate_once, array_literal, uniform, words
from quotelab.llm.examples import sample_by_label
from quotelab.session import materialize

MAX_DOMAINS = 64
STEPS_BETWEEN_STORES = 12

log = logging.getLogger(__name__)


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.hash(word), F.lit(buckets))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _softmax(logits: Column) -> Column:
    weights = F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits)))
    return evaluate_once(
        weights,
        lambda values: F.transform(values, lambda weight: weight / _array_sum(values)),
    )


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model over hashed words, with a log prior per domain and a log likelihood per bucket and domain."""

    domains: list[str]
    log_priors: list[float]
    log_likelihoods: list[list[float]]

    def posteriors(self, tokens: Column) -> Column:
        """Return the posterior probabilities in `domains` order, or the priors if `tokens` is empty.

        Words aren't independent, so the summed log likelihood is divided by the square root of the token count.
        """
        likelihood_table = array_literal(self.log_likelihoods, "array<array<double>>")
        priors = array_literal(self.log_priors, "array<double>")

        def add_log_likelihood(acc: Column, word: Column) -> Column:
            return F.zip_with(
                acc,
                likelihood_table[_bucket(word, len(self.log_likelihoods))],
                lambda a, b: a + b,
            )

        scores = F.aggregate(
            tokens,
            array_literal([0.0] * len(self.domains), "array<double>"),
            add_log_likelihood,
        )
        damping = F.sqrt(F.greatest(F.size(tokens), F.lit(1)))
        return evaluate_once(
            F.zip_with(priors, scores, lambda prior, score: prior + score / damping),
            _softmax,
        )


def fit_domains(
    labelled_df: DataFrame,
    label_col: str,
    examples_per_domain: int = 2000,
    buckets: int = 4096,
) -> DomainModel:
    """Fit the domain classifier on at most `examples_per_domain` texts for each value of `label_col`.

    Rows with a missing label or text are dropped. The model stores `buckets` log likelihoods per domain and supports
    at most 64 domains.
    """
    examples_df = labelled_df.select(F.col(label_col).alias("label"), "text")
    domain_sizes, sample_df = sample_by_label(
        examples_df, examples_per_domain, MAX_DOMAINS
    )
    words_df = sample_df.select("label", F.explode(words("text")).alias("word"))
    counts = [[1] * len(domain_sizes) for _ in range(buckets)]
    for domain, bucket, count in (
        words_df.groupBy("label", _bucket(F.col("word"), buckets)).count().collect()
    ):
        counts[bucket][domain] += count
    totals = [sum(column) for column in zip(*counts)]
    return DomainModel(
        domains=list(domain_sizes),
        log_priors=[
            math.log(size / sum(domain_sizes.values()))
            for size in domain_sizes.values()
        ],
        log_likelihoods=[
            [round(math.log(count / total), 3) for count, total in zip(row, totals)]
            for row in counts
        ],
    )


@dataclass(frozen=True)
class MixtureSettings:
    """Target mixture and optimiser settings.

    `weights` sets each domain's share of the tokens; omitted domains get 0. By default, the corpus shares are raised
    to the power `1 / temperature`. `tokens` is the token budget and defaults to the corpus size. Sampling rates are
    uncapped unless `max_rate` is set. Fitting stops when every domain is within `tolerance` x the token budget of its
    target, or when the loss stops improving. It raises an error if neither happens within `max_steps`.
    """

    weights: Mapping[str, float] | None = None
    temperature: float = 2.0
    tokens: float | None = None
    max_rate: float = math.inf
    tolerance: float = 1e-5
    max_steps: int = 1000
    seed: int = 0

    def targets(
        self, domains: Sequence[str], available_tokens: Sequence[float]
    ) -> list[float]:
        if self.weights is None:
            weights = [tokens ** (1 / self.temperature) for tokens in available_tokens]
        elif unknown := sorted(self.weights.keys() - set(domains)):
            raise ValueError(f"the labelled table has no examples of {unknown}")
        else:
            weights = [self.weights.get(domain, 0.0) for domain in domains]
        if min(weights) < 0 or sum(weights) <= 0:
            raise ValueError("weights must not be negative or all zero")
        token_budget = sum(available_tokens) if self.tokens is None else self.tokens
        return [token_budget * weight / sum(weights) for weight in weights]


def _apply_gradient_step(rate: Column, step: Column, max_rate: float) -> Column:
    """Apply one gradient step to a document's sampling rate and clip the result to [0, `max_rate`]."""
    updated_rate = rate - _array_sum(
        F.zip_with("posteriors", step, lambda posterior, delta: posterior * delta)
    )
    return F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate)))


def _compute_rate(start: Column, steps: list[list[float]], max_rate: float) -> Column:
    """Compute a document's rate by replaying `steps` on its posteriors, to avoid rewriting the table at every step."""
    history = array_literal(steps, "array<array<double>>")
    return F.aggregate(
        history, start, lambda rate, step: _apply_gradient_step(rate, step, max_rate)
    )


def _expected_tokens(rate: Column, domains: int) -> list[Column]:
    tokens = rate * F.col("n_tokens")
    return [
        F.coalesce(F.sum(tokens * F.col("posteriors")[k]), F.lit(0.0))
        for k in range(domains)
    ]


def _run_gradient_descent(
    df: DataFrame, domains: Sequence[str], mixture: MixtureSettings
) -> list[list[float]]:
    """Return the gradient steps that minimise the sum of (expected - target)^2 / available tokens.

    Each step runs one aggregation. With this scaling a step size of 1 never overshoots, but larger Barzilai-Borwein
    step sizes are tried first.
    """
    available_tokens = (
        list(df.agg(*_expected_tokens(F.lit(1.0), len(domains))).first())
        if domains
        else []
    )
    if not any(available_tokens):
        return []
    targets = mixture.targets(domains, available_tokens)
    scales = [1 / max(tokens, 1.0) for tokens in available_tokens]

    def sq_distance(left: Sequence[float], right: Sequence[float]) -> float:
        return sum(scale * (a - b) ** 2 for scale, a, b in zip(scales, left, right))

    steps, totals, step_size = [], available_tokens, 1.0
    df = df.select("n_tokens", "posteriors", F.lit(1.0).alias("old"))
    n_materialized_steps = 0
    for iteration in itertools.count():
        residuals = [total - target for total, target in zip(totals, targets)]
        if max(map(abs, residuals)) <= mixture.tolerance * sum(targets):
            return steps
        if iteration == mixture.max_steps:
            raise RuntimeError(
                f"the rates are still moving after {iteration} steps; raise max_steps or the tolerance"
            )
        # Round off floating-point differences caused by the order in which partitions are summed.
        step = [
            round(step_size * scale * residual, 9)
            for scale, residual in zip(scales, residuals)
        ]
        trial_df = df.withColumn(
            "old",
            _compute_rate(F.col("old"), steps[n_materialized_steps:], mixture.max_rate),
        )
        if len(steps) - n_materialized_steps >= STEPS_BETWEEN_STORES:
            trial_df = df = materialize(trial_df, "rates")
            n_materialized_steps = len(steps)
        trial_df = trial_df.withColumn(
            "new",
            _apply_gradient_step(
                F.col("old"), array_literal(step, "array<double>"), mixture.max_rate
            ),
        )
        sq_change_expr = F.sum(F.col("n_tokens") * (F.col("new") - F.col("old")) ** 2)
        sq_change, *new_totals = trial_df.agg(
            sq_change_expr, *_expected_tokens(F.col("new"), len(domains))
        ).first()
        if sq_distance(new_totals, targets) < sq_distance(totals, targets) * (1 - 1e-9):
            steps, totals, step_size = (
                [*steps, step],
                new_totals,
                max(sq_change / sq_distance(new_totals, totals), 1.0),
            )
        elif step_size > 1:
            step_size = max(step_size / 4, 1.0)
        else:
            break
    log.warning(
        "the mixture misses its targets: %s", dict(zip(domains, zip(totals, targets)))
    )
    return steps


def _with_sampling_rates(
    docs: DataFrame,
    passthrough_col: Column,
    model: DomainModel,
    mixture: MixtureSettings,
) -> DataFrame:
    def classify(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("bigint").alias("n_tokens"),
            model.posteriors(tokens).alias("posteriors"),
        )

    draw = uniform(F.lit(mixture.seed), "doc_id", "text").alias("draw")
    posteriors_df = materialize(
        docs.select(
            passthrough_col,
            draw,
            F.inline(F.array(evaluate_once(words("text"), classify))),
        ),
        "memberships",
    )
    rates_df = posteriors_df.withColumn(
        "rate",
        _compute_rate(
            F.lit(1.0),
            _run_gradient_descent(posteriors_df, model.domains, mixture),
            mixture.max_rate,
        ),
    )
    return rates_df.withColumn(
        "copies", F.floor(F.col("rate") + F.col("draw")).cast("int")
    ).drop("draw")


def compute_mixing_rates(
    docs: DataFrame, model: DomainModel, mixture: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `posteriors`, `rate`, `copies` and the most likely `domain` for each input row.

    `copies` is the rate, stochastically rounded using a hash of the seed, the id (which may be null) and the text.
    Duplicate rows are all counted and get the same result. A null or blank text has no tokens, and its posterior is the
    prior. Ties between domains are broken by name. Infeasible targets are approximated as closely as possible, with a
    warning. If the model has no domains or the corpus has no tokens, every rate is 1. Texts are never truncated, and
    other columns are ignored.
    """
    top_domain_index = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    rates_df = _with_sampling_rates(docs, F.col("doc_id"), model, mixture)
    return rates_df.withColumn(
        "domain", F.get(array_literal(model.domains, "array<string>"), top_domain_index)
    )


def _explode_copy_indices(count: str) -> Column:
    return F.explode(
        F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count).cast("int") - 1))
    ).alias("copy")


def mix(
    docs: DataFrame,
    model: DomainModel,
    mixture: MixtureSettings = MixtureSettings(),
    copy: str | None = None,
) -> DataFrame:
    """Resample the corpus by repeating each row `copies` times (see `compute_mixing_rates`), keeping all columns.

    If `copy` is set, the column of that name is added or replaced with each row's zero-based copy index.
    """
    rates_df = _with_sampling_rates(docs, F.struct("*").alias("row"), model, mixture)
    row = F.col("row").withField(copy, F.col("copy")) if copy else F.col("row")
    return (
        rates_df.select("row", _explode_copy_indices("copies"))
        .select(row.alias("row"))
        .select("row.*")
    )


def number_copies(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and a zero-based `copy` index among duplicates, for a mixture stored without one.

    Copies are counted by map-side partial aggregation, so each text is shuffled about once. Nulls compare as equal.
    """
    return (
        docs.groupBy("doc_id", "text")
        .count()
        .select("doc_id", "text", _explode_copy_indices("count"))
    )


def compute_domain_totals(rates_df: DataFrame, model: DomainModel) -> DataFrame:
    """Return token counts per domain: available in the corpus, expected under the fitted rates, and sampled."""
    shares = F.map_from_arrays(
        array_literal(model.domains, "array<string>"), F.col("posteriors")
    )
    shares_df = rates_df.select(
        "n_tokens", "rate", "copies", F.explode(shares).alias("domain", "share")
    )
    tokens = F.col("n_tokens") * F.col("share")
    return shares_df.groupBy("domain").agg(
        F.sum(tokens).alias("available"),
        F.sum(tokens * F.col("rate")).alias("expected"),
        F.sum(tokens * F.col("copies")).alias("drawn"),
    )
