"""Multiplicative rate models with one factor per feature, fitted by iterative proportional fitting.

A rate is events per exposure, such as clicks per impression. A sweep rescales each feature's
factors in turn so that expected events match observed events for every value of that feature.
The logs are read once and aggregated to one cell per combination of values; sweeps run on the cells.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlogs.errors import DataError
from adlogs.functions.logic import any_of
from adlogs.operators.frames import create_local_df, sum_columns
from adlogs.operators.joins import broadcast_if_small, join_null_safe
from adlogs.sources.scratch import checkpoint, materialize, materialize_and_aggregate

MODEL_SCHEMA = "feature string, value string, factor double"
# Up to this many cells fit in one partition, where window functions compute per-value totals
# without a shuffle. Larger inputs use an aggregation and a join instead.
MAX_WINDOWED_CELLS = 100_000

_BASE_RATE = "base_rate"
_SWEEP_HISTORY_SIZE = 6
# Maximum change to a log factor in one extrapolation.
_MAX_EXTRAPOLATION_STEP = 10


def filter_click_trials(cleaned: DataFrame) -> DataFrame:
    """Return the rows that are valid for estimating a click-through rate."""
    return cleaned.filter("impressions > 0 AND clicks <= impressions")


class FactorFit:
    """State of an iterative proportional fit.

    ``cells`` has one row per combination of feature values, with ``<feature>_factor`` columns.
    The predicted rate is ``base_rate`` times the factors, which are initialized to 1.
    """

    def __init__(
        self, df: DataFrame, features: Sequence[str], events: str, exposure: str
    ):
        self.rows = df
        self.features = features
        self.events = events
        self.exposure = exposure
        cells, stats = materialize_and_aggregate(
            df.groupBy(*features).agg(*sum_columns(exposure, events)),
            F.expr(f"array(count(*), try_divide(sum({events}), sum({exposure})))"),
        )
        self._windowed = stats[0] <= MAX_WINDOWED_CELLS
        self._store = checkpoint if self._windowed else materialize
        self.base_rate: float = stats[1] or 0.0
        self.cells = cells.withColumns(
            {f"{name}_factor": F.lit(1.0) for name in features}
        )

    def rate(self) -> Column:
        """Return each cell's predicted rate: the base rate times its factors."""
        factors = " * ".join(f"{name}_factor" for name in self.features)
        return F.expr(f"{self.base_rate!r}D * {factors}")

    def expected_events(self) -> Column:
        """Return each cell's expected events: its exposure times its predicted rate."""
        return F.col(self.exposure) * self.rate()

    def sweep(self, prior_events: float = 0.0) -> None:
        """Rescale every feature once. ``prior_events`` shrinks factors with little data toward 1."""
        self.cells = self._store(self._rescaled(self.cells, prior_events))

    def converge(self, share: float, events: float) -> None:
        """Sweep until expected events are within tolerance of observed events for every value.

        ``share`` is the relative tolerance and ``events`` the absolute one; the looser applies.

        Plain sweeps converge slowly when the optimal factors tend to 0 or infinity, so each sweep
        starts from an extrapolation of the last few (Anderson acceleration). An extrapolation that
        increases the deviance is rolled back.
        """
        columns = self.cells.columns
        empty_history = F.array()
        best = start = self.cells.withColumn("history", empty_history)
        history_size, best_deviance = 0, math.inf
        while True:
            history_size = min(history_size + 1, _SWEEP_HISTORY_SIZE)
            cells, (unconverged_count, deviance, *inner_products) = (
                self._measured_sweep(
                    start, history_size, f"greatest({share} * observed, {events})"
                )
            )
            if math.isfinite(deviance) and not unconverged_count:
                self.cells = cells.select(columns)
                return
            if history_size > 1 and not deviance <= best_deviance * (1 + 1e-12):
                start = best.withColumn("history", empty_history)
                history_size = 0
            elif math.isfinite(deviance):
                best = cells.select(*columns, "history")
                best_deviance = deviance
                start = self._guess(
                    best, np.reshape(inner_products, (history_size, history_size))
                )
            else:
                raise DataError(
                    "the factors that fit these rows lie beyond the range of a double"
                )

    def model(self) -> DataFrame:
        """Return the model as a table: the base rate and a ``factor`` per ``feature`` and ``value``.

        The table grows with feature cardinality but never has to fit on one machine.
        """
        stack_args = ", ".join(
            f"'{name}', string({name}), {name}_factor" for name in self.features
        )
        factors = (
            self.cells.selectExpr(f"stack({len(self.features)}, {stack_args})")
            .toDF("feature", "value", "factor")
            .groupBy("feature", "value")
            .agg(F.max("factor").alias("factor"))
        )
        base_rate_rows = [(_BASE_RATE, None, self.base_rate)]
        return factors.union(
            create_local_df(factors.sparkSession, base_rate_rows, MODEL_SCHEMA)
        )

    def residual_model(self, feature: str, prior_events: float) -> DataFrame:
        """Fit an additional feature to the residuals and return its ``model`` rows.

        Use this for a feature whose cardinality grows with the logs, such as the campaign. It costs
        one extra pass over the logs, whereas sweeping it would produce nearly one cell per row.
        """
        rates = broadcast_if_small(
            self.cells.select(*self.features, self.rate().alias("_rate"))
        )
        observed = F.sum(self.events)
        expected = F.expr(f"sum({self.exposure} * _rate)")
        factor = F.try_divide(observed + prior_events, expected + prior_events)
        return (
            join_null_safe(self.rows, rates, self.features)
            .groupBy(feature)
            .agg(F.coalesce(factor, F.lit(1.0)).alias("factor"))
            .selectExpr(
                f"'{feature}' AS feature", f"string({feature}) AS value", "factor"
            )
        )

    def _measured_sweep(
        self, start: DataFrame, history_size: int, tolerance: str
    ) -> tuple[DataFrame, list[float]]:
        """Run one sweep and prepend its log-scale ``result`` and ``step`` to ``history``.

        Return the cells and the convergence metrics: the number of unconverged cells, the deviance,
        and the pairwise inner products of the steps.
        """
        log_factors = (
            f"array({', '.join(f'ln({name}_factor)' for name in self.features)})"
        )
        step = f"zip_with({log_factors}, before, (new, old) -> coalesce(new - old, 0))"
        history_entry = f"array(struct({log_factors} AS result, {step} AS step))"
        cells = self._rescaled(
            start.withColumn("before", F.expr(log_factors)), 0.0
        ).withColumn(
            "history",
            F.expr(f"slice(concat({history_entry}, history), 1, {history_size})"),
        )
        # The last feature rescaled fits exactly, so it needs no convergence check.
        features_to_check = self.features[:-1]
        exceeds_tolerance = F.expr(f"abs(expected - observed) > {tolerance}")
        for name in features_to_check:
            cells = self._with_totals(cells, name).withColumn(
                f"{name}_is_off", exceeds_tolerance
            )
        observed = F.col(self.events)
        log_ratio = F.coalesce(
            F.ln(observed) - F.ln(self.expected_events()), F.lit(math.inf)
        )
        terms = "zip_with(history[{}].step, history[{}].step, (a, b) -> a * b)"
        inner_product = f"aggregate({terms}, 0D, (total, term) -> total + term)"
        metrics = F.array(
            F.count_if(any_of(F.col(f"{name}_is_off") for name in features_to_check)),
            F.coalesce(F.sum(F.when(observed > 0, observed * log_ratio)), F.lit(0.0)),
            *(
                F.sum(F.expr(inner_product.format(*pair)))
                for pair in np.ndindex(history_size, history_size)
            ),
        )
        return materialize_and_aggregate(cells, metrics, self._store)

    def _guess(self, cells: DataFrame, gram_matrix: np.ndarray) -> DataFrame:
        """Extrapolate factors from ``history``, with weights that minimize the combined step norm."""
        history_size = len(gram_matrix)
        ridge = (1e-10 * np.trace(gram_matrix) or 1) * np.eye(history_size)
        weights = np.linalg.solve(gram_matrix + ridge, np.ones(history_size))
        for i, name in enumerate(self.features):
            step = " + ".join(
                f"{weight}D * coalesce(history[{lag}].result[{i}] - history[0].result[{i}], 0)"
                for lag, weight in enumerate(weights / weights.sum())
            )
            clipped_step = f"greatest(least({step}, {_MAX_EXTRAPOLATION_STEP}), -{_MAX_EXTRAPOLATION_STEP})"
            cells = cells.withColumn(
                f"{name}_factor", F.expr(f"{name}_factor * exp({clipped_step})")
            )
        return cells

    def _rescaled(self, start: DataFrame, prior_events: float) -> DataFrame:
        cells = start.coalesce(1) if self._windowed else start
        for name in self.features:
            factor = f"{name}_factor"
            prior = f"{prior_events!r}D"
            new_factor = f"try_divide({factor} * (observed + {prior}), expected + {factor} * {prior})"
            cells = self._with_totals(cells, name).withColumn(
                factor, F.expr(f"coalesce({new_factor}, {factor})")
            )
        return cells.select(start.columns)

    def _with_totals(self, cells: DataFrame, feature: str) -> DataFrame:
        totals = {
            "observed": F.sum(self.events),
            "expected": F.sum(self.expected_events()),
        }
        if self._windowed:
            window = Window.partitionBy(feature)
            return cells.withColumns(
                {name: total.over(window) for name, total in totals.items()}
            )
        value_totals = cells.groupBy(feature).agg(
            *[total.alias(name) for name, total in totals.items()]
        )
        return join_null_safe(
            cells.drop(*totals), broadcast_if_small(value_totals), [feature]
        )


def with_rate(
    df: DataFrame, model: DataFrame, features: Sequence[str], rate_column: str
) -> DataFrame:
    """Add the model's predicted rate as ``rate_column``. Unseen feature values get a factor of 1.

    The broadcast size check runs per feature, so a model with too many campaigns to broadcast does
    not also force a shuffle on age or gender.
    """
    model = checkpoint(model)
    base_rate = model.filter(F.col("feature") == _BASE_RATE).first().factor
    df = df.withColumn(rate_column, F.lit(base_rate))
    for name in features:
        factors = model.filter(F.col("feature") == name).selectExpr(
            "value _value", "factor _factor"
        )
        keyed = df.withColumn("_value", F.col(name).cast("string"))
        df = (
            join_null_safe(keyed, broadcast_if_small(factors), ["_value"], "left")
            .withColumn(rate_column, F.expr(f"{rate_column} * coalesce(_factor, 1)"))
            .drop("_value", "_factor")
        )
    return df
