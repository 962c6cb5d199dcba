"""Monitor ingestion: fetch outcomes, coverage, data gaps and late arrivals."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    explode,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    max_by,
    octet_length,
    sequence,
    sort_array,
    struct,
    unix_date,
    unix_micros,
    when,
)

from powermarket import codes, schemas
from powermarket.functions import utc
from powermarket.functions.frames import drop_null_rows
from powermarket.operators import landing, parsing, timeline

FEED_KEY = ["kind", "country"]
FEED_DAY_KEY = ["kind", "country", "dt"]

# A day's data is due at 06:00 UTC the next day, and is late once it is 24 hours overdue.
DUE_AFTER_HOURS = 30
LATE_AFTER_HOURS = 24


def fetches(responses: DataFrame) -> DataFrame:
    """Return deduplicated fetch log records, without payloads."""
    return responses.select(schemas.FETCH_LOG.names).distinct()


def build_run_report(responses: DataFrame) -> DataFrame:
    """Report fetch counts by outcome, bytes received and countries with no successful fetch, per feed and day."""
    size = when(_has_outcome(codes.OK), octet_length(landing.response_body()))
    sizes = responses.select(
        *FEED_DAY_KEY, "fetch_id", "outcome", coalesce(size, lit(0)).alias("size")
    )
    measures = {**_outcome_counts(), "n_bytes": F.sum("size")}
    per_country = (
        sizes.distinct()
        .groupBy(FEED_DAY_KEY)
        .agg(*(value.alias(name) for name, value in measures.items()))
    )
    pending_countries = sort_array(collect_list(when(col("n_ok") == 0, col("country"))))
    return per_country.groupBy("kind", "dt").agg(
        *(F.sum(name).alias(name) for name in measures),
        array_join(pending_countries, ",").alias("open_countries"),
    )


def build_fetch_plan(
    spark: SparkSession, countries: Collection[str], first_day: date, last_day: date
) -> DataFrame:
    """Build a plan with one date range per feed and country, in the format of :func:`build_refetch_plan`."""
    if first_day > last_day:
        raise ValueError(f"the first day, {first_day}, is after the last, {last_day}")
    ranges = [
        (kind, country, first_day, last_day)
        for kind in codes.FEEDS
        for country in sorted(set(countries))
    ]
    return spark.createDataFrame(
        ranges, "kind string, country string, first_day date, last_day date"
    )


def explode_date_ranges(ranges: DataFrame) -> DataFrame:
    """Explode ranges into one row per feed, country and day ``dt``, from ``first_day`` to ``last_day`` inclusive."""
    days = explode(sequence(unix_date("first_day"), unix_date("last_day")))
    return ranges.withColumn("day", days).select(
        *FEED_KEY, date_from_unix_date("day").alias("dt")
    )


def get_expected_days(observed: DataFrame) -> DataFrame:
    """Return a row for both feeds on every day from each country's first to its last observed ``dt``."""
    ranges = observed.groupBy("country").agg(
        F.min("dt").alias("first_day"), F.max("dt").alias("last_day")
    )
    return explode_date_ranges(
        ranges.withColumn("kind", explode(lit(list(codes.FEEDS))))
    )


def feed_coverage(files: DataFrame) -> DataFrame:
    """Report whether a file has landed for each expected feed, country and day. Payloads are never read."""
    feed_files = parsing.feed_files(files)
    landed = feed_files.groupBy(FEED_DAY_KEY).agg(
        F.count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes")
    )
    status = when(col("n_files") > 0, "landed").otherwise("missing")
    coverage = (
        get_expected_days(feed_files).join(landed, FEED_DAY_KEY, "left").fillna(0)
    )
    return coverage.select(*FEED_DAY_KEY, status.alias("status"), "n_files", "n_bytes")


def build_refetch_plan(responses: DataFrame) -> DataFrame:
    """Return the ranges of consecutive expected days with no successful fetch."""
    counts = (count.alias(name) for name, count in _outcome_counts().items())
    attempts = fetches(responses).groupBy(FEED_DAY_KEY).agg(*counts)
    pending_days = (
        get_expected_days(responses)
        .join(attempts, FEED_DAY_KEY, "left")
        .withColumn("n_untried_days", isnull("n_ok").cast("long"))
        .fillna(0)
        .filter(col("n_ok") == 0)
    )
    measures = dict.fromkeys(["n_failed", "n_no_data", "n_untried_days"], F.sum)
    return timeline.find_consecutive_runs(
        pending_days, FEED_KEY, unix_date("dt"), measures
    ).select(
        *FEED_KEY,
        date_from_unix_date("first").alias("first_day"),
        date_from_unix_date("last").alias("last_day"),
        (col("last") - col("first") + 1).cast("long").alias("n_days"),
        *measures,
    )


def feed_status(fetch_log: DataFrame, *extra_keys: str) -> DataFrame:
    """Summarize fetch status per feed, country and ``extra_keys``.

    Reports the latest day with data, the last fetch and the number of unsuccessful fetches since the last success.
    """
    keys = [*FEED_KEY, *extra_keys]
    attempt = struct("fetched_at", "fetch_id", "outcome")
    last_success = (
        fetch_log.filter(_has_outcome(codes.OK))
        .groupBy(keys)
        .agg(F.max(attempt).alias("last_success"))
    )
    is_miss_since_ok = isnull("last_success") | (attempt > col("last_success"))
    return (
        fetch_log.join(last_success, keys, "left")
        .groupBy(keys)
        .agg(
            F.count("*").alias("n_fetches"),
            F.max(when(_has_outcome(codes.OK), col("dt"))).alias("newest_day"),
            F.max(attempt).outcome.alias("last_outcome"),
            F.max("fetched_at").alias("last_fetched_at"),
            count_if(is_miss_since_ok).alias("misses_since_ok"),
        )
    )


def merge_statuses(statuses: DataFrame, period_column: str) -> DataFrame:
    """Merge the statuses of consecutive fetch-time periods into one status per feed and country."""
    last_success = F.max(when(isnotnull("newest_day"), col(period_column))).over(
        Window.partitionBy(FEED_KEY)
    )
    misses = when(col(period_column) < last_success, 0).otherwise(
        col("misses_since_ok")
    )
    return (
        statuses.withColumn("misses_since_ok", misses)
        .groupBy(FEED_KEY)
        .agg(
            F.sum("n_fetches").alias("n_fetches"),
            F.max("newest_day").alias("newest_day"),
            max_by("last_outcome", period_column).alias("last_outcome"),
            F.max("last_fetched_at").alias("last_fetched_at"),
            F.sum("misses_since_ok").alias("misses_since_ok"),
        )
    )


def summarize_late_arrivals(points: DataFrame) -> DataFrame:
    """Summarize first-arrival delays and count late and resent days per feed and country."""
    due_at = utc.add_minutes(utc.start_of_day("dt"), DUE_AFTER_HOURS * 60)
    delay_micros = unix_micros(F.min("landed_at")) - unix_micros(due_at)
    daily_arrivals = points.groupBy(FEED_DAY_KEY).agg(
        (delay_micros / (60 * utc.MICROS_PER_MINUTE)).alias("delay_hours"),
        (F.max("landed_at") > F.min("landed_at")).alias("was_resent"),
    )
    return daily_arrivals.groupBy(FEED_KEY).agg(
        F.count("*").alias("n_days"),
        count_if(col("delay_hours") >= LATE_AFTER_HOURS).alias("n_late_days"),
        count_if("was_resent").alias("n_resent_days"),
        avg("delay_hours").alias("avg_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
    )


def series_gaps(points: DataFrame) -> DataFrame:
    """Find runs of missing hours between two covered hours of a series.

    Each day of a series is aggregated into a 24-bit mask before the shuffle. This leaves one small
    row per series and calendar day, regardless of the resolution or the number of duplicate deliveries.
    """
    series_key = ["kind", "country", "psr_type"]
    mask, hour = col("mask"), col("hour")
    midnight = col("day").cast("long") * utc.HOURS_PER_DAY
    last_covered = midnight + _highest_set_bit(mask)
    daily_masks = (
        drop_null_rows(points, ["datetime_utc", "point_value"])
        .groupBy(*series_key, utc.to_epoch_day("datetime_utc").alias("day"))
        .agg(bit_or(_bit_mask(utc.hour_of_day("datetime_utc"))).alias("mask"))
        .withColumn(
            "covered_before_today",
            lag(last_covered).over(Window.partitionBy(series_key).orderBy("day")),
        )
    )

    # Most days are complete and contiguous with the previous day, so only explode the others into hours.
    is_contiguous = (bit_count(mask) == utc.HOURS_PER_DAY) & col(
        "covered_before_today"
    ).eqNullSafe(midnight - 1)
    covered_hours = (
        daily_masks.filter(~is_contiguous)
        .withColumn("hour", explode(sequence(lit(0), lit(utc.HOURS_PER_DAY - 1))))
        .filter(bit_get(mask, hour) == 1)
    )

    # A gap ends at each covered hour that does not directly follow the previous covered hour.
    earlier_mask = mask.bitwiseAND(_bit_mask(hour) - 1)
    prev_hour = when(
        earlier_mask > 0, midnight + _highest_set_bit(earlier_mask)
    ).otherwise(col("covered_before_today"))
    start, end = prev_hour + 1, midnight + hour
    return covered_hours.filter(end > start).select(
        *series_key,
        utc.from_epoch_hour(start).alias("gap_start"),
        utc.from_epoch_hour(end).alias("gap_end"),
        (end - start).alias("missing_hours"),
    )


def _has_outcome(outcome: str) -> Column:
    return col("outcome") == outcome


def _outcome_counts() -> dict[str, Column]:
    return {
        f"n_{outcome}": count_if(_has_outcome(outcome)) for outcome in codes.OUTCOMES
    }


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1), bit_index)


def _highest_set_bit(mask: Column) -> Column:
    """Return the zero-based index of the highest set bit."""
    return length(F.bin(mask)) - 1
