"""Analyze prices over time: calendar rollups, base and peak blocks, trends, negative price episodes and spikes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    date_add,
    explode,
    floor,
    from_utc_timestamp,
    get,
    grouping_id,
    lit,
    max_by,
    min_by,
    month,
    sqrt,
    to_utc_timestamp,
    try_divide,
    unix_date,
    when,
    year,
)

from powermarket.functions import exact, utc
from powermarket.functions.columns import struct_of
from powermarket.operators import silver, timeline

MARKET_ZONE = "Europe/Amsterdam"

# Local start times of the first and last hours in the weekday peak block.
PEAK_HOURS = (8, 19)


def compute_calendar_rollup(market: DataFrame) -> DataFrame:
    """Aggregate price and renewable share per country and month, with subtotals per year, per country and overall."""
    price = col("price_eur_mwh")
    share = col("renewable_share_pct")
    day = utc.date("datetime_utc")
    # A rollup duplicates its input once per grain, so pre-aggregate by month.
    monthly_stats = (
        silver.drop_null_prices(market)
        .groupBy("country", year(day).alias("year"), month(day).alias("month"))
        .agg(
            F.count(price).alias("n_prices"),
            F.sum(exact.ticks(price)).alias("price_ticks"),
            F.min(price).alias("lowest"),
            F.max(price).alias("highest"),
            F.count(share).alias("n_shares"),
            F.sum(exact.ticks(share)).alias("share_ticks"),
        )
    )
    # The grouping ID has one bit set for each rolled-up column.
    grain = get(lit(["month", "year", "country", "all"]), bit_count(grouping_id()))
    totals = monthly_stats.rollup("country", "year", "month").agg(
        F.sum("n_prices").alias("n_prices"),
        exact.mean_of_ticks(F.sum("price_ticks"), F.sum("n_prices")).alias(
            "avg_price_eur_mwh"
        ),
        F.min("lowest").alias("min_price_eur_mwh"),
        F.max("highest").alias("max_price_eur_mwh"),
        exact.mean_of_ticks(F.sum("share_ticks"), F.sum("n_shares")).alias(
            "avg_renewable_share_pct"
        ),
        grain.alias("grain"),
    )
    return totals.select("grain", *totals.columns[:-1])


def compute_base_and_peak(
    hourly_prices: DataFrame, time_zone: str = MARKET_ZONE
) -> DataFrame:
    """Compute base, peak and off-peak prices per local delivery day, which has 23, 24 or 25 hours."""
    price = col("price_eur_mwh")
    day = col("delivery_day")
    local_time = from_utc_timestamp("hour_utc", time_zone)
    is_peak = utc.hour_of_day(local_time).between(*PEAK_HOURS) & ~utc.is_weekend(day)

    def get_start_hour(local_date: Column) -> Column:
        return utc.to_epoch_hour(
            to_utc_timestamp(utc.start_of_day(local_date), time_zone)
        )

    return (
        hourly_prices.withColumn("delivery_day", utc.date(local_time))
        .groupBy("country", "delivery_day")
        .agg(
            F.count("*").alias("n_hours"),
            (
                F.count("*") == get_start_hour(date_add(day, 1)) - get_start_hour(day)
            ).alias("is_complete"),
            exact.mean(price).alias("base_price"),
            exact.mean(when(is_peak, price)).alias("peak_price"),
            exact.mean(when(~is_peak, price)).alias("offpeak_price"),
        )
    )


def compute_rolling_trends(daily: DataFrame, days: int = 14) -> DataFrame:
    """Compute rolling averages of daily fact measures over ``days`` calendar days and the day-over-day price change."""
    price = col("avg_price_eur_mwh")
    measures = {
        "price": price,
        "volatility": col("price_volatility"),
        "share": col("avg_renewable_share_pct"),
    }

    def add_trends(df: DataFrame, time_window: WindowSpec) -> DataFrame:
        rolling_window = time_window.rangeBetween(1 - days, Window.currentRow)
        prev_day_price = F.max(price).over(time_window.rangeBetween(-1, -1))
        trends = {
            "price_change": exact.difference(price, prev_day_price),
            "n_days": F.count("*").over(rolling_window),
        }
        for name, value in measures.items():
            total = F.sum(exact.ticks(value)).over(rolling_window)
            count = F.count(value).over(rolling_window)
            trends[f"{name}_{days}d"] = exact.mean_of_ticks(total, count)
        return df.withColumns(trends)

    dated = daily.filter(col("date_day").isNotNull())
    return timeline.apply_blocked_window(
        dated, ["country"], unix_date("date_day"), add_trends, days
    ).select(
        "country",
        "date_day",
        price,
        "price_change",
        "n_days",
        *(f"{name}_{days}d" for name in measures),
    )


def find_negative_episodes(resampled_market: DataFrame) -> DataFrame:
    """Find runs of consecutive negative-price hours, with their price statistics and mean renewable share."""
    price = col("price_eur_mwh")
    share = col("renewable_share_pct")
    negative_hours = resampled_market.filter(price < 0).withColumns(
        {
            "min_price_eur_mwh": price,
            "price_ticks": exact.ticks(price),
            "share_ticks": exact.ticks(share),
            "n_shares": share.isNotNull().cast("long"),
        }
    )
    measures = {
        "min_price_eur_mwh": F.min,
        "price_ticks": F.sum,
        "share_ticks": F.sum,
        "n_shares": F.sum,
    }
    n_hours = col("last") - col("first") + 1
    return timeline.find_consecutive_runs(
        negative_hours, ["country"], utc.to_epoch_hour("hour_utc"), measures
    ).select(
        "country",
        utc.from_epoch_hour("first").alias("start_utc"),
        utc.from_epoch_hour(col("last") + 1).alias("end_utc"),
        n_hours.alias("n_hours"),
        "min_price_eur_mwh",
        exact.mean_of_ticks("price_ticks", n_hours).alias("avg_price_eur_mwh"),
        exact.mean_of_ticks("share_ticks", "n_shares").alias("avg_renewable_share_pct"),
    )


def detect_spikes(
    hourly_prices: DataFrame,
    baseline_hours: int = 336,
    min_baseline: int = 24,
    threshold: float = 3.0,
) -> DataFrame:
    """Find hours whose price is more than ``threshold`` standard deviations from the mean of the preceding hours."""
    with_baseline = _with_baseline_sums(hourly_prices, baseline_hours)

    # Scale both the deviation from the mean and the sum of squared deviations by n. Comparing these needs no
    # division or square root, so rounding cannot flag a price at exactly ``threshold`` standard deviations.
    n, total = col("n"), col("total")
    scaled_deviation = n * (col("level") - col("origin")) - total
    scaled_sum_squares = n * col("squares") - total * total
    is_spike = scaled_deviation * scaled_deviation * (n - 1) > scaled_sum_squares * (
        n * threshold**2
    )

    stddev = sqrt(try_divide(scaled_sum_squares, n * (n - 1)))
    return with_baseline.filter(
        (n >= min_baseline) & (col("squares") > 0) & is_spike
    ).select(
        "country",
        "hour_utc",
        "price_eur_mwh",
        ((total + n * col("origin")) / (n * exact.COARSE_TICKS_PER_UNIT)).alias(
            "baseline_mean"
        ),
        (stddev / exact.COARSE_TICKS_PER_UNIT).alias("baseline_stddev"),
        try_divide(scaled_deviation / n, stddev).alias("z_score"),
    )


def _with_baseline_sums(hourly_prices: DataFrame, baseline_hours: int) -> DataFrame:
    """Add the price in ticks as ``level``, and the ``n``, ``total`` and ``squares`` of its trailing baseline window.

    Hours are partitioned into blocks of ``baseline_hours``, so each baseline spans the tail of one block and
    the head of the next. Both parts are running sums from the shared block boundary, taken over offsets from
    an ``origin`` price at that boundary. Values are never subtracted back out of a running sum, so even an
    extreme price outside the baseline cannot cause precision loss.
    """
    hour = col("hour")
    level = col("level")
    is_head = col("is_head")
    block_window = Window.partitionBy("country", "block")
    head_window = block_window.orderBy(hour).rangeBetween(Window.unboundedPreceding, -1)
    tail_window = block_window.orderBy(hour.desc()).rangeBetween(
        Window.unboundedPreceding, baseline_hours
    )

    def compute_running_sums(
        is_in_part: Column, window: WindowSpec, origin_column: str
    ) -> Column:
        offset = when(is_in_part, level - col(origin_column))
        total, squares = (
            coalesce(F.sum(term).over(window), lit(0.0))
            for term in (offset, offset * offset)
        )
        return struct_of(n=F.count(offset).over(window), total=total, squares=squares)

    # Duplicate each hour: once as a head row in its own block, and once as a tail row in the next.
    partial_sums = (
        hourly_prices.withColumn("hour", utc.to_epoch_hour("hour_utc"))
        .withColumn("level", exact.ticks("price_eur_mwh", exact.COARSE_TICKS_PER_UNIT))
        .withColumn("is_head", explode(lit([True, False])))
        .withColumn("block", floor(hour / baseline_hours) + (~is_head).cast("int"))
        .withColumn(
            "head_origin", min_by(level, when(is_head, hour)).over(block_window)
        )
        .withColumn(
            "tail_origin", max_by(level, when(~is_head, hour)).over(block_window)
        )
        .withColumn("head", compute_running_sums(is_head, head_window, "head_origin"))
        .withColumn("tail", compute_running_sums(~is_head, tail_window, "tail_origin"))
    )
    head, tail = col("head"), col("tail")
    origin = when(tail.n > 0, col("tail_origin")).otherwise(col("head_origin"))
    origin_shift = when(head.n > 0, col("head_origin") - origin).otherwise(0.0)
    return partial_sums.filter(is_head).withColumns(
        {
            "origin": origin,
            "n": (tail.n + head.n).cast("double"),
            "total": tail.total + head.total + head.n * origin_shift,
            "squares": tail.squares
            + head.squares
            + origin_shift * (2 * head.total + head.n * origin_shift),
        }
    )
