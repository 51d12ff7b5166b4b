"""Forecast each medication's weekly number of dispensations.

The forecast is the median over a lookback window, compounded at a weekly growth rate. The window
and rate are shared by all medications and selected by backtesting on recent history: sparse demand
favours a long window, while high-volume, seasonal demand favours a short one. Medians make the
result robust to outliers such as a campaign week or the start of a season.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicrelay.operators.ledger import distinct_medication_ids
from clinicrelay.storage import materialize_checkpoint

_LOOKBACK_WEEKS = (1, 3, 6, 9, 12)
_WEEKLY_GROWTH_RATES = tuple(step * 0.0025 for step in range(-8, 9))
_NUM_BACKTESTS = 12


def forecast_demand(
    entries: DataFrame, first_week: date, horizon_weeks: int = 4
) -> DataFrame:
    """Return forecast and actual weekly demand from ``first_week``, fitted only on earlier data."""
    history_weeks = max(_LOOKBACK_WEEKS) + _NUM_BACKTESTS + horizon_weeks
    series = materialize_checkpoint(
        _aggregate_weekly_demand(entries, first_week, history_weeks, horizon_weeks)
    )
    min_week = series.select(F.min(F.array_min(F.map_keys("demand")))).first()[0] or -1
    lookback, growth = _select_params_by_backtest(series, min_week, horizon_weeks)
    return _generate_forecasts(
        series, min_week, horizon_weeks, [0], [lookback], [growth]
    ).select(
        "medication_id",
        F.date_add(F.lit(first_week), 7 * F.col("ahead")).alias("week_start"),
        "actual",
        "forecast",
    )


def _aggregate_weekly_demand(
    entries: DataFrame, first_week: date, history_weeks: int, horizon_weeks: int
) -> DataFrame:
    """Build a map from week number to demand for each medication seen before week 0.

    Weeks older than any lookback window are merged into one bucket to bound the size of the map.
    """
    week = F.floor(F.date_diff("dispensed_on", F.lit(first_week)) / 7).cast("int")
    return (
        entries.where(week < horizon_weeks)
        .select(
            F.explode(distinct_medication_ids()).alias("medication_id"),
            F.greatest(week, F.lit(-history_weeks)).alias("week"),
        )
        .groupBy("medication_id", "week")
        .count()
        .groupBy("medication_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "demand"
            )
        )
        .where(F.array_min(F.map_keys("demand")) < 0)
    )


def _select_params_by_backtest(
    series: DataFrame, min_week: int, horizon_weeks: int
) -> tuple[int, float]:
    """Select the lookback and growth rate minimising median error relative to a naive forecast."""
    # Each backtest needs at least one week of history, and its horizon must end before week 0.
    origins = range(
        max(min_week + 1, 1 - horizon_weeks - _NUM_BACKTESTS), 1 - horizon_weeks
    )
    if not origins:
        return max(_LOOKBACK_WEEKS), 0.0

    def sum_abs_error(forecast_col: str) -> Column:
        return F.sum(F.abs(F.col("actual") - F.col(forecast_col)))

    return (
        _generate_forecasts(
            series,
            min_week,
            horizon_weeks,
            origins,
            _LOOKBACK_WEEKS,
            _WEEKLY_GROWTH_RATES,
        )
        .groupBy("memory", "growth", "origin")
        .agg(
            (sum_abs_error("forecast") / (sum_abs_error("last_week") + 1)).alias(
                "error"
            )
        )
        .groupBy("memory", "growth")
        .agg(F.median("error").alias("error"))
        .orderBy("error", F.abs("growth"), F.desc("memory"), "growth")
        .first()[:2]
    )


def _generate_forecasts(
    series: DataFrame,
    min_week: int,
    horizon_weeks: int,
    origins: Iterable[int],
    lookbacks: Iterable[int],
    growth_rates: Iterable[float],
) -> DataFrame:
    """Forecast per medication, parameter set and week ahead, using the weeks before each origin."""
    origin = F.col("origin")
    lookback = F.col("memory")
    weeks_ahead = F.col("ahead")

    def explode_values(values: Iterable) -> Column:
        return F.explode(F.lit(list(values)))

    def get_demand(week: Column) -> Column:
        return F.zeroifnull(F.col("demand")[week])

    window_weeks = F.sequence(
        F.greatest(origin - lookback, F.lit(min_week)), origin - 1
    )
    recent = F.col("recent")
    midpoint = (F.size("recent") - 1) / 2
    median = (
        recent[F.floor(midpoint).cast("int")] + recent[F.ceil(midpoint).cast("int")]
    ) / 2
    forecast = F.col("level") * (1 + F.col("growth")) ** (
        F.col("level_age") + weeks_ahead
    )
    return (
        series.withColumn("origin", explode_values(origins))
        .withColumn("memory", explode_values(lookbacks))
        .withColumn("recent", F.sort_array(F.transform(window_weeks, get_demand)))
        .withColumns(
            {
                "level": median,
                "level_age": midpoint + 1,
                "last_week": get_demand(origin - 1),
            }
        )
        .withColumn("ahead", explode_values(range(horizon_weeks)))
        .withColumn("actual", get_demand(origin + weeks_ahead))
        .withColumn("growth", explode_values(growth_rates))
        .withColumn("forecast", F.rint(forecast))
    )
