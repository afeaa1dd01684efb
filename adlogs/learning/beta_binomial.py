"""Beta-binomial maximum likelihood estimation, summed exactly in Spark over the distinct counts."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlogs.operators.frames import create_local_df
from adlogs.sources.scratch import checkpoint

LOWEST, HIGHEST = 0.01, 10_000.0

# Grid steps evaluated per iteration on each side of the current best prior, in both dimensions.
_GRID_STEPS = 16
_SHRINK_FACTOR = 8
_PRECISION = 1e-6
_MIN_IMPROVEMENT = 1e-11


def fit_beta_prior(
    totals_df: DataFrame, successes: str, trials: str
) -> tuple[float, float]:
    """Return the maximum likelihood alpha and beta between ``LOWEST`` and ``HIGHEST``.

    The likelihood has a long, narrow ridge in (alpha, beta) space, so the grid search is
    reparameterised to run across and along it. The grid recentres on its best point and shrinks,
    or expands if the likelihood is still improving at its edge.
    """
    counts_df = checkpoint(
        totals_df.selectExpr(
            f"stack(3, 'alpha', {successes}, 'beta', {trials} - {successes}, 'both', {trials})"
            " AS (kind, value)"
        )
        .groupBy("kind", "value")
        .count()
    )
    offsets = np.linspace(-1, 1, 2 * _GRID_STEPS + 1)
    grid = np.stack(np.meshgrid(offsets, offsets), axis=-1).reshape(-1, 2)
    centre = np.full(2, 0.5)
    radius = np.full(2, 0.5)
    best_likelihood = -math.inf
    while radius.max() > _PRECISION:
        points = np.clip(centre + radius * grid, 0, 1)
        likelihoods = _mean_log_likelihoods(
            counts_df, [_to_alpha_beta(*point) for point in points]
        )
        best_idx = likelihoods.argmax()
        expand = (abs(grid[best_idx]) == 1) & (points[best_idx] % 1 > 0)
        expand &= likelihoods[best_idx] > best_likelihood + _MIN_IMPROVEMENT
        centre = points[best_idx]
        best_likelihood = likelihoods[best_idx]
        radius = (
            np.where(expand, 2 * radius, radius)
            if expand.any()
            else radius / _SHRINK_FACTOR
        )
    return _to_alpha_beta(*centre)


def _to_alpha_beta(odds: float, strength: float) -> tuple[float, float]:
    """Map a point in the unit square, which spans the allowed range, to alpha and beta."""
    log_range = math.log(HIGHEST / LOWEST)
    log_odds = (2 * odds - 1) * log_range
    min_shape = LOWEST * math.exp(strength * (log_range - abs(log_odds)))
    alpha, beta = (
        min(min_shape * math.exp(max(x, 0)), HIGHEST) for x in (log_odds, -log_odds)
    )
    return alpha, beta


def _mean_log_likelihoods(
    counts_df: DataFrame, priors: list[tuple[float, float]]
) -> np.ndarray:
    """Compute each prior's mean log-likelihood, up to a constant, in one pass over the counts."""
    terms = [
        (prior_idx, *term)
        for prior_idx, (alpha, beta) in enumerate(priors)
        for term in (("alpha", alpha, 1), ("beta", beta, 1), ("both", alpha + beta, -1))
    ]
    schema = "prior int, kind string, start double, sign int"
    terms_df = create_local_df(counts_df.sparkSession, terms, schema)
    log_rising = f"{_log_gamma_shift('value')} - {_log_gamma_shift('0')}"
    # The grid has a fixed size, so it is safe to broadcast.
    grouped = counts_df.join(F.broadcast(terms_df), "kind").groupBy("prior")
    means = dict(
        grouped.agg(
            F.expr(f"3 * sum(count * sign * ({log_rising})) / sum(count)")
        ).collect()
    )
    return np.array([means.get(prior_idx, 0.0) for prior_idx in range(len(priors))])


def _log_gamma_shift(value: str) -> str:
    """Build SQL for ln Gamma(value + start), omitting terms that do not depend on ``start``.

    Uses Stirling's series with the argument shifted by six, where it is accurate to nine decimal
    places. Omitting the large constant term preserves that precision for any count.
    """
    base = f"({value} + 6D)"
    z = f"({value} + 6D + start)"
    series = f"1 / (12 * {z}) - 1 / (360 * pow({z}, 3)) + 1 / (1260 * pow({z}, 5))"
    shift_product = " * ".join(f"({value} + start + {offset})" for offset in range(6))
    leading = f"({base} - 0.5) * log1p(start / {base}) + start * (ln({z}) - 1)"
    return f"({leading} + {series} - ln({shift_product}))"
