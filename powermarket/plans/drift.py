"""Detect drift by comparing stored point values with a rebuild from bronze. Row counts alone can miss it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit, some, when

from powermarket.functions import utc
from powermarket.operators import parsing
from powermarket.plans.concurrency import run_concurrently
from powermarket.plans.silver import record_errors
from powermarket.sources.lake import Lake
from powermarket.sources.scratch import create_application_scratch, temporary_scratch

# The timestamp comes first: it is the most selective column, which makes sorting by key cheapest.
POINT_KEY = ["datetime_utc", "country", "psr_type", "kind"]
STATUSES = ("equal", "different", "only_stored", "only_rebuilt")


def audit_drift(lake: Lake, files: DataFrame, stored: DataFrame) -> DataFrame:
    """Count keys by drift status per feed, country and UTC day, without modifying stored points.

    ``stored`` holds the points of both feeds. A key is equal if it has the same set of values on both sides,
    using null-safe comparison. The values of all other keys are written to ``lake.drift`` with flags for
    their sources. Parse errors in ``files`` are written to ``lake.parse_errors``.
    """
    with temporary_scratch(lake.spark) as scratch:
        parsed = scratch.keep(parsing.parse_files(files))
        values = scratch.keep(
            _with_statuses(_flag_value_sources(stored, parsing.points(parsed)))
        )
        keys = values.filter("stands_for_key")
        drifted = values.filter("status != 'equal'")
        counts = keys.groupBy(
            "kind", "country", utc.date("datetime_utc").alias("date_day")
        ).agg(
            *(
                count_if(col("status") == status).alias(f"n_{status}")
                for status in STATUSES
            )
        )
        return run_concurrently(
            lake.spark,
            lambda: create_application_scratch(lake.spark).keep(counts),
            lambda: lake.drift.overwrite(drifted),
            lambda: record_errors(lake, parsed),
        )[0]


def _flag_value_sources(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    tagged = stored.select(*POINT_KEY, "point_value", lit(True).alias("is_stored"))
    tagged = tagged.union(rebuilt.select(*POINT_KEY, "point_value", lit(False)))
    return tagged.groupBy(*POINT_KEY, "point_value").agg(
        some("is_stored").alias("in_stored"),
        some(~col("is_stored")).alias("in_rebuilt"),
    )


def _with_statuses(values: DataFrame) -> DataFrame:
    """Add each key's ``status`` to its distinct values, and flag exactly one row per key as ``stands_for_key``."""
    key_window = Window.partitionBy(POINT_KEY)
    status = (
        when(~some("in_rebuilt").over(key_window), "only_stored")
        .when(~some("in_stored").over(key_window), "only_rebuilt")
        .when(every(col("in_stored") & col("in_rebuilt")).over(key_window), "equal")
        .otherwise("different")
    )
    is_max_value = col("point_value").eqNullSafe(F.max("point_value").over(key_window))
    return values.withColumns({"status": status, "stands_for_key": is_max_value})
