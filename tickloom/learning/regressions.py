"""Per-symbol least-squares regressions, computed from moments with map-side aggregation."""

from pyspark.sql import DataFrame

from tickloom.functions.columns import extend, aliased_columns
from tickloom.functions.status import Thresholds

MIN_OBSERVATIONS = 20


def _fit_lines(
    observations: DataFrame, count_col: str, min_observations: int
) -> DataFrame:
    """Regress ``y`` on ``x`` for each symbol with enough observations and non-constant ``x``."""
    fits = observations.groupBy("symbol").agg(
        *aliased_columns(
            **{count_col: "count(*)"},
            slope="regr_slope(y, x)",
            intercept="regr_intercept(y, x)",
            r_squared="try_divide(pow(covar_pop(x, y), 2), var_pop(x) * var_pop(y))",
            x_varies="min(x) < max(x)",
            y_varies="min(y) < max(y)",
        )
    )
    valid_fits = fits.filter(f"{count_col} >= {min_observations} AND x_varies")
    return extend(valid_fits, r_squared="if(y_varies, r_squared, NULL)").drop(
        "x_varies", "y_varies"
    )


def mean_reversion_fit(
    returns: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Regress log close on its one-hour lag and compute the mean-reversion half-life."""
    observations = extend(returns, x="ln(previous_close)", y="ln(close)")
    fits = _fit_lines(observations, "pair_count", min_observations).drop("r_squared")
    half_life = "if(slope > 0.001D AND slope < 0.999D, ln(0.5) / ln(slope), NULL)"
    return extend(fits, half_life_hours=half_life)


def volume_response_fit(
    staged_df: DataFrame,
    min_observations: int = MIN_OBSERVATIONS,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Regress log volume on absolute percent change from the previous close, except large moves."""
    filtered_df = staged_df.filter(
        f"volume > 0 AND NOT {thresholds.is_large_move('change_percent')}"
    )
    observations = extend(filtered_df, x="abs(double(change_percent))", y="ln(volume)")
    return _fit_lines(observations, "tick_count", min_observations)
