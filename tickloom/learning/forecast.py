"""Forecast each symbol's price range for the next hour.

Ranges are either normal (about one percent) or *outliers* inflated by a bad print. The model is
entirely quantile-based and handles the two cases separately.

* A normal range is specific to the symbol. The forecast is the symbol's *level* (a low quantile of
  its past ranges) times a factor learned per *regime* (the previous range relative to the level).
* An outlier range depends on the hour's tick count. Hours are bucketed by expected *activity*, and
  the bucket median is used when the bucket is mostly outliers or the level is unreliable.

Each estimate is shrunk towards a prior, more strongly for smaller samples. The level quantile and
the thresholds for outlier range and share are tuned on the last quarter of the training period.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.functions.clock import DAY, bucket_offset, timestamp_literal
from tickloom.functions.columns import extend, aliased_columns
from tickloom.operators.series import PRECEDING_FRAME
from tickloom.operators.trends import lag_one_hour
from tickloom.sources.storage import materialize

LEVEL_QUANTILES = (0.25, 0.375, 0.5)
OUTLIER_RANGES = (5, 20)
OUTLIER_SHARES = (0.5, 0.7)

# Weight of the prior, as a pseudo-count of examples or bars.
_PRIOR_EXAMPLES, _PRIOR_BARS = 10, 1


class Hyperparameters(NamedTuple):
    """A combination of level quantile, outlier range threshold and outlier share threshold."""

    level_quantile: float
    wild_range: float
    wild_share: float

    @property
    def level(self) -> str:
        """SQL expression for the selected quantile of the symbol's past ranges."""
        return f"levels[{LEVEL_QUANTILES.index(self.level_quantile)}]"

    @property
    def mood(self) -> str:
        """SQL expression for the regime.

        It is 0 if the previous range is at most the level, 1 if at most twice the level, else 2.
        """
        return f"int(previous_range > {self.level}) + int(previous_range > 2 * {self.level})"


PARAM_GRID = [
    Hyperparameters(*values)
    for values in product(LEVEL_QUANTILES, OUTLIER_RANGES, OUTLIER_SHARES)
]


class ForecastMetrics(NamedTuple):
    """Mean absolute errors of the model and of a baseline that predicts the training median."""

    examples: int
    model_error: float | None
    baseline_error: float | None


def build_range_examples(bars: DataFrame) -> DataFrame:
    """Build the target range and point-in-time features for bars that directly follow another."""

    def preceding_window(*keys: str) -> str:
        return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY hour {PRECEDING_FRAME})"

    range_expr = "double(hour_high - hour_low) / double(hour_high) * 100"
    quantiles = ", ".join(f"{quantile}D" for quantile in LEVEL_QUANTILES)
    features_df = extend(
        extend(bars.filter("hour_low > 0"), actual_range=range_expr),
        previous_range=lag_one_hour("actual_range"),
        previous_ticks=lag_one_hour("update_count"),
        usual_ticks=f"avg(update_count) {preceding_window('symbol', bucket_offset('hour', DAY))}",
        levels=f"percentile_approx(actual_range, array({quantiles}), 1000) {preceding_window('symbol')}",
        past_bars=f"count(*) {preceding_window('symbol')}",
    )
    return features_df.filter("previous_range IS NOT NULL").selectExpr(
        "symbol",
        "hour",
        "previous_range",
        "actual_range",
        "levels",
        "past_bars",
        "int(log2(coalesce(usual_ticks, previous_ticks))) AS activity",
    )


def _lookup_expr(mapping: dict[int, float], key: str, default: float) -> str:
    branches = "".join(f" WHEN {k} THEN {v}D" for k, v in mapping.items())
    return f"CASE {key}{branches} ELSE {default}D END" if mapping else f"{default}D"


def _weighted_median(value: str, weight: str = "1L") -> str:
    """Build SQL for the exact weighted median of values capped at 100. Rounding bounds memory."""
    return f"percentile(round(least({value}, 100), 3), 0.5D, {weight})"


def _shrink_to_prior(estimate: float, num_examples: int, prior: float) -> float:
    return prior + (estimate - prior) * num_examples / (num_examples + _PRIOR_EXAMPLES)


@dataclass(frozen=True)
class RangeModel:
    """Fitted model: a factor per regime, and a median and outlier share per activity bucket."""

    settings: Hyperparameters
    median_range: float | None
    mood_factors: dict[int, float]
    pool_medians: dict[int, float]
    wild_shares: dict[int, float]

    @classmethod
    def fit_each(
        cls, examples: DataFrame, candidates: Sequence[Hyperparameters]
    ) -> list[RangeModel]:
        """Fit one model per candidate, using weighted medians to minimize absolute error."""
        outlier_shares = ", ".join(
            f"avg(int(actual_range > {params.wild_range}))" for params in candidates
        )
        agg_exprs = aliased_columns(
            median=_weighted_median("actual_range"),
            size="count(*)",
            wild=f"array({outlier_shares})",
        )
        # Both collects are small: at most one row per power of two, and per candidate and regime.
        buckets = {
            row.activity: row
            for row in examples.rollup("activity").agg(*agg_exprs).collect()
        }
        global_median = buckets.pop(None).median if buckets else None
        candidate_structs = ", ".join(
            f"struct({i} AS number, {params.level} AS level, {params.mood} AS mood,"
            f" {params.wild_range}D AS wild_range)"
            for i, params in enumerate(candidates)
        )
        factor = _weighted_median("actual_range / level", weight="ceil(level * 1e6)")
        regimes = (
            examples.selectExpr("actual_range", f"inline(array({candidate_structs}))")
            .filter("level > 0 AND level <= wild_range")
            .groupBy("number", "mood")
            .agg(*aliased_columns(factor=factor, size="count(*)"))
            .collect()
        )
        return [
            cls(
                params,
                global_median,
                {
                    row.mood: _shrink_to_prior(row.factor, row.size, 1)
                    for row in regimes
                    if row.number == i
                },
                {
                    key: _shrink_to_prior(row.median, row.size, global_median)
                    for key, row in buckets.items()
                },
                {
                    key: _shrink_to_prior(row.wild[i], row.size, 0)
                    for key, row in buckets.items()
                },
            )
            for i, params in enumerate(candidates)
        ]

    @classmethod
    def fit(cls, examples: DataFrame) -> RangeModel:
        """Grid search, validating on the last quarter of the examples, then refit on all data."""
        (cutoff,) = examples.selectExpr("percentile(unix_seconds(hour), 0.75D)").first()
        is_validation = f"unix_seconds(hour) > {cutoff or 0}D"
        models = cls.fit_each(examples.filter(f"NOT {is_validation}"), PARAM_GRID)
        errors = (
            f"round(avg(abs(actual_range - {model.formula})), 9)" for model in models
        )
        errors = [
            error or 0
            for error in examples.filter(is_validation).selectExpr(*errors).first()
        ]
        return cls.fit_each(examples, [PARAM_GRID[errors.index(min(errors))]])[0]

    @property
    def formula(self) -> str:
        """SQL expression for an example's prediction, or 0 if the training set was empty."""
        if self.median_range is None:
            return "0D"
        level = self.settings.level
        outlier_range = self.settings.wild_range
        bucket_median = _lookup_expr(self.pool_medians, "activity", self.median_range)
        symbol_estimate = f"least({level} * {_lookup_expr(self.mood_factors, self.settings.mood, 1)}, 100)"
        prior = f"{_PRIOR_BARS} * least({bucket_median}, {outlier_range})"
        shrunk_estimate = (
            f"(past_bars * {symbol_estimate} + {prior}) / (past_bars + {_PRIOR_BARS})"
        )
        outlier_share = _lookup_expr(self.wild_shares, "activity", 0)
        is_normal = f"{level} <= {outlier_range} AND {outlier_share} <= {self.settings.wild_share}"
        return f"if({is_normal}, {shrunk_estimate}, {bucket_median})"

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the ``predicted_range`` column."""
        return extend(examples, predicted_range=self.formula)

    def accuracy(self, predictions: DataFrame) -> ForecastMetrics:
        """Compute the mean absolute error of ``predictions`` and of the baseline."""
        metrics_df = predictions.selectExpr(
            "count(*)",
            "avg(abs(actual_range - predicted_range))",
            f"avg(abs(actual_range - {self.median_range or 0}D))",
        )
        return ForecastMetrics(*metrics_df.first())


def backtest_range_forecast(
    bars: DataFrame, train_until: datetime
) -> tuple[DataFrame, ForecastMetrics]:
    """Train on the hours before ``train_until``, then predict and evaluate the remaining hours."""
    examples = materialize(build_range_examples(bars), "range-examples")
    model = RangeModel.fit(examples.filter(f"hour < {timestamp_literal(train_until)}"))
    predictions = model.predict(
        examples.filter(f"hour >= {timestamp_literal(train_until)}")
    ).select("symbol", "hour", "previous_range", "actual_range", "predicted_range")
    return predictions, model.accuracy(predictions)
