"""Exact binomial and hypergeometric probabilities as column expressions.

Both use a recurrence on the ratio of consecutive probabilities to avoid computing factorials.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverline.functions.columns import ColumnOrName, as_column


def hypergeometric_cdf(
    at_most: ColumnOrName,
    drawn: ColumnOrName,
    marked: ColumnOrName,
    total: ColumnOrName,
) -> Column:
    """Return the hypergeometric probability ``P(X <= at_most)``.

    ``X`` is the number of successes in a sample of size ``drawn``, taken without replacement from
    a population of size ``total`` that contains ``marked`` successes.
    """
    at_most, drawn, marked, total = map(as_column, (at_most, drawn, marked, total))
    excess_draws = drawn + marked - total
    min_k = F.greatest(excess_draws, F.lit(0))
    max_k = F.least(drawn, marked)

    def pmf_ratio(k: Column) -> Column:
        """Return ``P(X = k - 1) / P(X = k)``."""
        return k * (k - excess_draws) / ((marked - k + 1) * (drawn - k + 1))

    # Sum both tails using Horner's rule, relative to P(X = at_most).
    lower_range = F.sequence(min_k, at_most)
    upper_range = F.sequence(max_k, at_most + 1)
    lower_tail = F.aggregate(
        lower_range, F.lit(0.0), lambda acc, k: 1 + acc * pmf_ratio(k)
    )
    upper_tail = F.aggregate(
        upper_range, F.lit(0.0), lambda acc, k: (1 + acc) / pmf_ratio(k)
    )
    cdf = 1 / (1 + upper_tail / lower_tail)
    return F.when(at_most < min_k, 0.0).when(at_most >= max_k, 1.0).otherwise(cdf)


def binomial_quantile(trials: ColumnOrName, rate: ColumnOrName, level: float) -> Column:
    """Return the smallest ``k`` with ``P(X <= k) >= level`` for ``X ~ Binomial(trials, rate)``."""
    trials, rate = as_column(trials), as_column(rate)

    def build_state(log_pmf: Column, cdf: Column, quantile: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_chance"), cdf.alias("mass"), quantile.alias("below")
        )

    def update_state(acc: Column, successes: Column) -> Column:
        cdf = acc["mass"] + F.exp(acc["log_chance"])
        ratio = (trials - successes + 1) / successes * rate / (1 - rate)
        quantile = F.when(cdf < level, successes).otherwise(acc["below"])
        return build_state(acc["log_chance"] + F.ln(ratio), cdf, quantile)

    initial_state = build_state(trials * F.ln(1 - rate), F.lit(0.0), trials * 0)
    final_state = F.aggregate(F.sequence(F.lit(1), trials), initial_state, update_state)
    return F.when(rate == 0, 0).when(rate == 1, trials).otherwise(final_state["below"])
