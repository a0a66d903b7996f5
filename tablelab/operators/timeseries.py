"""Smoothing, decomposition and forecasting for multiple time series.

Input tables have one row per series and date. The date range therefore bounds the size of a series,
regardless of raw data volume, so windows partitioned by ``keys`` are safe. Chained operations share
one shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablelab.functions.columns import array_lookup
from tablelab.functions.dates import WEEKDAY_NAMES
from tablelab.operators.relational import version_sort_key


def fill_series_gaps(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Insert a row for each date or integer missing from ``time_col`` within each series.

    Inserted rows have nulls in the remaining non-key columns. ``observed`` is true only for original rows.
    """
    next_time = F.lead(time_col).over(Window.partitionBy(*keys).orderBy(time_col))
    return _pad_series(df, keys, time_col, until=F.coalesce(next_time - 1, time_col))


def _pad_series(
    df: DataFrame, passthrough_cols: Sequence[str], time_col: str, until: Column
) -> DataFrame:
    """After each row, add one row per time step through ``until``, with nulls except in ``passthrough_cols``."""
    cols_to_null = [
        name for name in df.columns if name not in (*passthrough_cols, time_col)
    ]
    return (
        df.withColumn("_until", until)
        .select(
            "*", F.posexplode(F.sequence(time_col, "_until")).alias("_ahead", "_step")
        )
        .withColumns({time_col: F.col("_step"), "observed": F.expr("_ahead = 0")})
        .withColumns(
            {name: F.when(F.col("observed"), F.col(name)) for name in cols_to_null}
        )
        .drop("_until", "_ahead", "_step")
    )


@dataclass(frozen=True)
class DailySeries:
    """Operations on a table of daily time series, configured by its key, date and value column names."""

    keys: Sequence[str]
    date: str
    value: str

    @property
    def _series(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    @property
    def _by_date(self) -> WindowSpec:
        return self._series.orderBy(self.date)

    def moving_average(self, window_size: int) -> Column:
        """Return the trailing mean over ``window_size`` rows, or null if there are fewer non-null values.

        The window frame is row-based, so it spans gaps in the dates.
        """
        _require_positive("window", window_size)
        trailing_window = self._by_date.rowsBetween(1 - window_size, 0)
        is_complete = F.count(self.value).over(trailing_window) == window_size
        return F.when(
            is_complete, F.sum(self.value).over(trailing_window) / window_size
        )

    def regularize(self, df: DataFrame) -> DataFrame:
        """Insert rows for the missing dates in each series; see ``fill_series_gaps``."""
        return fill_series_gaps(df, self.keys, self.date)

    def last_observation(self, df: DataFrame, version: Sequence[str] = ()) -> DataFrame:
        """Return each series' latest date and its value, even if null; ``version`` breaks ties on the date."""
        sort_key = version_sort_key(df, [self.date, *version])
        return df.groupBy(*self.keys).agg(
            F.max(self.date).alias(self.date),
            F.max_by(self.value, sort_key).alias(self.value),
        )

    def weekday_profile(self, df: DataFrame) -> DataFrame:
        """Compute the count ``n`` and ``mean`` of the values per weekday, always returning seven rows per series."""
        values = [
            F.when(F.weekday(self.date) == day, F.col(self.value)) for day in range(7)
        ]
        weekday_stats = F.array(
            *(
                F.struct(F.count(value).alias("n"), F.avg(value).alias("mean"))
                for value in values
            )
        )
        weekday_name = array_lookup(WEEKDAY_NAMES, "weekday_no").alias("weekday_name")
        return (
            df.groupBy(*self.keys)
            .agg(F.posexplode(weekday_stats).alias("weekday_no", "_day"))
            .select(*self.keys, "weekday_no", weekday_name, "_day.*")
        )

    def decomposition_obstacle(self, period: int = 7) -> Column:
        """Return the reason the row's series cannot be decomposed, or null if it can."""
        row_count = F.count("*").over(self._series)
        first_date = F.min(self.date).over(self._series)
        last_date = F.max(self.date).over(self._series)
        return (
            F.when(row_count <= F.datediff(last_date, first_date), "skipped days")
            .when(F.count(self.value).over(self._series) < row_count, "missing values")
            .when(row_count < 2 * period, "too short")
        )

    def decompose(self, df: DataFrame, period: int = 7) -> DataFrame:
        """Decompose each value into additive ``trend``, ``seasonal`` and ``residual`` components.

        The trend is a centred moving average and is null for half a period at each end. The
        seasonal component is the mean detrended value for each phase of the cycle, centred on zero.
        All three are null for the entire series if ``decomposition_obstacle`` is not null.
        """
        _require_positive("period", period)
        trend = F.when(
            F.isnull(self.decomposition_obstacle(period)), self._centred_mean(period)
        )
        detrended = F.col(self.value) - F.col("trend")
        phase_window = Window.partitionBy(*self.keys, "_phase")
        # Divide by each phase's row count so that all phases are weighted equally in the sum.
        seasonal_mean = F.sum(F.expr("_pattern / _cycles")).over(self._series) / period
        return (
            df.withColumns(
                {
                    "trend": trend,
                    "_phase": F.pmod(F.unix_date(self.date), F.lit(period)),
                }
            )
            .withColumns(
                {
                    "_pattern": F.avg(detrended).over(phase_window),
                    "_cycles": F.count("*").over(phase_window),
                }
            )
            .withColumn("seasonal", F.col("_pattern") - seasonal_mean)
            .withColumn("residual", detrended - F.col("seasonal"))
            .drop("_phase", "_pattern", "_cycles")
        )

    def _centred_mean(self, period: int) -> Column:
        half_period = period // 2
        centred_window = self._by_date.rowsBetween(-half_period, half_period)
        total = F.sum(self.value).over(centred_window)
        if period % 2 == 0:
            # For an even period the window spans period + 1 rows, so each endpoint gets half weight.
            total -= (
                F.first(self.value).over(centred_window)
                + F.last(self.value).over(centred_window)
            ) / 2
        return F.when(
            F.count(self.value).over(centred_window) == 2 * half_period + 1,
            total / period,
        )

    def forecast(self, df: DataFrame, window_size: int, horizon: int) -> DataFrame:
        """Forecast each series by repeating its last moving average for ``days_ahead`` from 1 to ``horizon``."""
        _require_positive("horizon", horizon)
        return (
            self.last_observation(
                df.withColumn(self.value, self.moving_average(window_size))
            )
            .withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .withColumn(self.date, F.date_add(self.date, "days_ahead"))
            .select(*self.keys, "days_ahead", self.date, self.value)
        )

    def append_forecast(self, df: DataFrame, level_col: str, horizon: int) -> DataFrame:
        """Append ``horizon`` forecast days to each series at its last ``level_col`` value, flagged in ``row_type``."""
        _require_positive("horizon", horizon)
        date = F.col(self.date)
        until = F.when(
            date == F.max(date).over(self._series), date + horizon
        ).otherwise(date)
        value = F.when(F.col("observed"), F.col(self.value)).otherwise(F.col("_level"))
        return (
            _pad_series(
                df.withColumn("_level", F.col(level_col)),
                [*self.keys, "_level"],
                self.date,
                until,
            )
            .withColumns(
                {
                    self.value: value,
                    "row_type": F.expr("if(observed, 'Actual', 'Forecast')"),
                }
            )
            .drop("observed", "_level")
        )

    def backtest(self, df: DataFrame, window_size: int, horizon: int) -> DataFrame:
        """Compute rolling-origin error metrics for ``forecast``, per series and ``days_ahead``."""
        _require_positive("horizon", horizon)
        day_window = self._series.orderBy(F.unix_date(self.date))
        actuals = [
            F.max(self.value).over(day_window.rangeBetween(days, days))
            for days in range(1, horizon + 1)
        ]
        return (
            df.withColumns(
                {
                    "_forecast": self.moving_average(window_size),
                    "_later": F.array(*actuals),
                }
            )
            .select(
                *self.keys,
                "_forecast",
                F.posexplode("_later").alias("_place", "_actual"),
            )
            .groupBy(*self.keys, F.expr("_place + 1 AS days_ahead"))
            .agg(
                F.expr("count(_forecast - _actual) AS n"),
                F.expr("avg(_forecast - _actual) AS mean_error"),
                F.expr("avg(abs(_forecast - _actual)) AS mean_absolute_error"),
            )
        )


def _require_positive(name: str, value: int) -> None:
    if value < 1:
        raise ValueError(f"The {name} must be at least 1, not {value}.")
