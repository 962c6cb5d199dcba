"""Revision handling: latest record per key, upserts and price history.

Versions are ordered by landing time. Ties are broken in favour of the greater value.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from powermarket.functions import utc
from powermarket.functions.frames import union_by_name, drop_null_rows
from powermarket.operators.silver import drop_null_quantities, drop_null_prices

# The timestamp comes first: it is the most selective column, which makes sorting by key cheapest.
PRICE_KEY = ["datetime_utc", "country"]
PRICE_ORDER = ["landed_at", "price_eur_mwh"]
GENERATION_KEY = ["datetime_utc", "country", "psr_type"]
GENERATION_ORDER = ["landed_at", "quantity_mw"]

_LANDING_DAY = [*PRICE_KEY, "landing_day"]


def get_latest_records(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record per key according to ``order``, with nulls sorting first.

    Uses an aggregation instead of a ranking window, so each task shuffles only one row per key,
    however many versions the key has.
    """
    other_columns = [name for name in df.columns if name not in (*key, *order)]
    latest = df.groupBy(*key).agg(F.max(struct(*order, *other_columns)).alias("winner"))
    return latest.select(*key, "winner.*").select(df.columns)


def latest_prices(points: DataFrame) -> DataFrame:
    """Return the latest price per country and timestamp, ignoring null timestamps and prices."""
    return get_latest_records(
        drop_null_prices(points).select(*PRICE_KEY, *PRICE_ORDER),
        PRICE_KEY,
        PRICE_ORDER,
    )


def latest_generation(points: DataFrame) -> DataFrame:
    """Return the latest quantity per country, timestamp and type, ignoring null timestamps and quantities."""
    valid_points = drop_null_quantities(points).select(
        *GENERATION_KEY, *GENERATION_ORDER
    )
    return get_latest_records(valid_points, GENERATION_KEY, GENERATION_ORDER)


def merge(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    merge_no: int,
) -> DataFrame:
    """Upsert ``updates`` into ``target``, returning the latest version of each key.

    ``inserted_by`` and ``changed_by`` hold the numbers of the merges that inserted and last updated
    a row. An update identical to the stored version is a no-op, so the merge is idempotent.
    """
    versions = union_by_name(
        [
            target.select(*key, *order, "inserted_by", "changed_by"),
            updates.select(*key, *order),
        ]
    )
    latest = F.max(struct(*order, "changed_by"))
    return versions.groupBy(*key).agg(
        *(latest[name].alias(name) for name in order),
        coalesce(F.max("inserted_by"), lit(merge_no)).alias("inserted_by"),
        coalesce(latest.changed_by, lit(merge_no)).alias("changed_by"),
    )


def build_merge_report(merged: DataFrame, merge_no: int) -> DataFrame:
    """Label each row with the action taken by the last merge: inserted, updated or kept."""
    action = (
        when(col("inserted_by") == merge_no, "inserted")
        .when(col("changed_by") == merge_no, "updated")
        .otherwise("kept")
    )
    return merged.withColumn("merge_action", action).drop("inserted_by", "changed_by")


def build_price_history(points: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every price version and its validity interval.

    A landing starts a new version if its price differs from the previous one. A key can be restated
    any number of times, so changes are detected within each landing day, and only one summary row
    per day is sorted across the whole key.
    """
    changes = _detect_intraday_changes(points)
    # Force a sort-merge join: both sides have about one row per price, but Spark underestimates the aggregated side.
    joined = changes.join(_link_landing_days(changes).hint("merge"), _LANDING_DAY)

    # A day's first landing is not a change if the previous landing day closed at the same price.
    daily_version_no = col("place") - col("n_carried")
    valid_to = coalesce("next_change", "later_change")
    return joined.filter(daily_version_no > 0).select(
        "country",
        "datetime_utc",
        (col("n_earlier") + daily_version_no).cast("int").alias("version_no"),
        "price_eur_mwh",
        col("landed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions from :func:`build_price_history` that were current at ``as_of``."""
    as_of_ts = utc.instant(as_of)
    return history.filter(
        (col("valid_from") <= as_of_ts)
        & (col("is_current") | (col("valid_to") > as_of_ts))
    )


def summarize_price_keys(points: DataFrame) -> DataFrame:
    """Return each key's first landing time, maximum price, and ``is_revised`` flag for multiple distinct prices."""
    price = col("price_eur_mwh")
    return (
        drop_null_prices(points)
        .groupBy(PRICE_KEY)
        .agg(
            F.min("landed_at").alias("valid_from"),
            F.max(price).alias("price_eur_mwh"),
            (F.min(price) < F.max(price)).alias("is_revised"),
        )
    )


def build_unrevised_history(key_summary: DataFrame) -> DataFrame:
    """Return :func:`build_price_history` rows for the unrevised keys from :func:`summarize_price_keys`."""
    version_columns = {
        "version_no": lit(1),
        "valid_to": lit(None).cast("timestamp"),
        "is_current": lit(True),
    }
    return (
        key_summary.filter(~col("is_revised"))
        .withColumns(version_columns)
        .drop("is_revised")
    )


def _detect_intraday_changes(points: DataFrame) -> DataFrame:
    """Return the first landing and each price change per key and landing day, numbered in ``place``."""
    price = col("price_eur_mwh")
    landings = (
        drop_null_prices(points)
        .groupBy(*PRICE_KEY, "landed_at")
        .agg(F.max(price).alias("price_eur_mwh"))
    )
    day_window = Window.partitionBy(_LANDING_DAY).orderBy("landed_at")
    # Drop null keys explicitly: the join would infer different filters per side, preventing shuffle reuse.
    with_landing_day = drop_null_rows(
        landings.withColumn("landing_day", utc.to_epoch_day("landed_at")), _LANDING_DAY
    )
    return (
        with_landing_day.withColumn(
            "is_repeat", price.eqNullSafe(lag(price).over(day_window))
        )
        .filter(~col("is_repeat"))
        .withColumn("place", row_number().over(day_window))
        .withColumn("next_change", lead("landed_at").over(day_window))
    )


def _link_landing_days(changes: DataFrame) -> DataFrame:
    """Compute the version offset and next change time that link each key's landing days.

    ``n_carried`` is 1 if the day opens at the previous landing day's closing price. ``n_earlier`` counts
    the versions from earlier days, and ``later_change`` is the time of the first change on a later day.
    """
    daily_summary = changes.groupBy(_LANDING_DAY).agg(
        min_by("price_eur_mwh", "place").alias("opening"),
        max_by("price_eur_mwh", "place").alias("closing"),
        F.min("landed_at").alias("first_landing"),
        F.min("next_change").alias("second_landing"),
        count("*").alias("n_landings"),
    )
    asc_window = Window.partitionBy(PRICE_KEY).orderBy("landing_day")
    desc_window = Window.partitionBy(PRICE_KEY).orderBy(desc("landing_day"))
    is_carried_over = col("opening").eqNullSafe(lag("closing").over(asc_window))
    n_versions = col("n_landings") - col("n_carried")
    first_change = when(col("n_carried") == 0, col("first_landing")).otherwise(
        col("second_landing")
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    return daily_summary.withColumn("n_carried", is_carried_over.cast("int")).select(
        *_LANDING_DAY,
        "n_carried",
        coalesce(
            F.sum(n_versions).over(asc_window.rowsBetween(*preceding_frame)), lit(0)
        ).alias("n_earlier"),
        F.min(first_change)
        .over(desc_window.rowsBetween(*preceding_frame))
        .alias("later_change"),
    )
