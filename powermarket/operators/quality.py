"""Data quality tests, audits and reconciliation. Checks only report; they never drop rows or fail a run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from powermarket import codes
from powermarket.functions import exact, utc
from powermarket.functions.columns import struct_of
from powermarket.functions.frames import union_by_name, drop_null_rows
from powermarket.operators import gold, silver
from powermarket.session import scale_shuffle_partitions

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"

POINT_KEY = ["kind", "country", "datetime_utc", "psr_type"]


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once in ``column``, with their ``count``."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .count()
        .filter(col("count") > 1)
    )


def find_orphans(child: DataFrame, key: list[str], parent: DataFrame) -> DataFrame:
    """Return the rows of ``child`` with no match in ``parent``, ignoring keys that contain nulls."""
    return drop_null_rows(child, key).join(parent, key, "left_anti")


@dataclass(frozen=True)
class DataTest:
    """A single-column data test. A relationships test checks against the same column in ``parent``."""

    table: str
    column: str
    name: str
    parent: str | None = None

    def failures(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row per failure."""
        df = tables[self.table]
        if self.name == NOT_NULL:
            return find_null_rows(df, self.column)
        if self.name == UNIQUE:
            return find_duplicate_values(df, self.column)
        if self.name == RELATIONSHIPS:
            return find_orphans(df, [self.column], tables[self.parent])
        raise ValueError(f"unknown data test {self.name!r}")


STAR_SCHEMA_TESTS = (
    DataTest("dim_country", "country", UNIQUE),
    DataTest("dim_country", "country", NOT_NULL),
    DataTest("dim_date", "date_day", UNIQUE),
    DataTest("dim_date", "date_day", NOT_NULL),
    DataTest("fct_hourly_market", "country", NOT_NULL),
    DataTest("fct_hourly_market", "country", RELATIONSHIPS, "dim_country"),
    DataTest("fct_hourly_market", "date_day", NOT_NULL),
    DataTest("fct_hourly_market", "date_day", RELATIONSHIPS, "dim_date"),
    DataTest("fct_hourly_market", "price_eur_mwh", NOT_NULL),
    DataTest("fct_daily_summary", "country", NOT_NULL),
    DataTest("fct_daily_summary", "country", RELATIONSHIPS, "dim_country"),
    DataTest("fct_daily_summary", "date_day", NOT_NULL),
    DataTest("fct_daily_summary", "date_day", RELATIONSHIPS, "dim_date"),
)


def run_tests(
    tables: Mapping[str, DataFrame], tests: Sequence[DataTest] = STAR_SCHEMA_TESTS
) -> DataFrame:
    """Count the failures of each test. All tests run in one query plan, each reading only its own column."""
    results = union_by_name(
        test.failures(tables).agg(
            lit(test.table).alias("table_name"),
            lit(test.column).alias("column_name"),
            lit(test.name).alias("test_name"),
            count("*").alias("failures"),
        )
        for test in tests
    )
    return results.withColumn("passed", col("failures") == 0)


def audit_feed(points: DataFrame, kind: str) -> DataFrame:
    """Return one row with a feed's counts of points, null timestamps and exact duplicates.

    Triggers an eager count of the points to size the deduplication shuffle.
    """
    scale_shuffle_partitions(points.sparkSession, points.count())
    row_counts = points.groupBy(
        silver.PRICE_ROW if kind == codes.PRICES else silver.GENERATION_ROW
    ).count()
    n = col("count")
    metrics = {
        "n_rows": n,
        "n_null_timestamps": when(isnull("datetime_utc"), n),
        "n_duplicates": n - 1,
    }
    totals = (
        coalesce(F.sum(value), lit(0)).alias(name) for name, value in metrics.items()
    )
    return row_counts.agg(lit(kind).alias("kind"), *totals)


def find_null_points(points: DataFrame) -> DataFrame:
    """Return one row per null timestamp or null value in either feed, with the point's delivery metadata."""
    is_null_timestamp = isnull("datetime_utc")
    is_null_value = isnull("point_value")
    value_name = when(col("kind") == codes.PRICES, "price_eur_mwh").otherwise(
        "quantity_mw"
    )
    null_columns = array_compact(
        array(when(is_null_timestamp, "datetime_utc"), when(is_null_value, value_name))
    )
    return points.filter(is_null_timestamp | is_null_value).select(
        "kind",
        explode(null_columns).alias("column_name"),
        "country",
        "datetime_utc",
        "psr_type",
        "point_value",
        "dt",
        "landed_at",
    )


def find_conflicting_keys(points: DataFrame) -> DataFrame:
    """Return the keys in either feed with multiple distinct values, which violate the silver table grain."""
    return (
        points.filter(col("datetime_utc").isNotNull())
        .select(*POINT_KEY, "point_value")
        .distinct()
        .groupBy(POINT_KEY)
        .agg(
            count("*").alias("n_values"),
            F.min("point_value").alias("min_value"),
            F.max("point_value").alias("max_value"),
        )
        .filter(col("n_values") > 1)
    )


def find_generation_orphans(
    generation_points: DataFrame,
    dim_country: DataFrame,
    dim_date: DataFrame,
    production_types: DataFrame,
) -> DataFrame:
    """Return the countries, days and types in silver generation missing from their dimension or code list.

    The lookups run before deduplication. With stored dimensions, which Spark knows are small enough
    to broadcast, only the orphan rows are shuffled.
    """
    dimensions = {
        "country": dim_country,
        "date_day": dim_date,
        "psr_type": production_types,
    }
    df = generation_points.withColumn("date_day", utc.date("datetime_utc"))
    orphan_columns = []
    for name, dimension in dimensions.items():
        df = df.join(
            dimension.select(name, lit(True).alias(f"has_{name}")), name, "left"
        )
        orphan_value = when(isnull(f"has_{name}"), col(name).cast("string"))
        orphan_columns.append(orphan_value.alias(name))

    key = ["column_name", "orphan_value"]
    return (
        df.select(struct(*silver.GENERATION_ROW).alias("row"), *orphan_columns)
        .unpivot("row", list(dimensions), *key)
        .filter(col("orphan_value").isNotNull())
        .select(*key, "row.*")
        .distinct()
        .groupBy(key)
        .agg(
            count("*").alias("n_rows"),
            F.min("datetime_utc").alias("first_instant"),
            F.max("datetime_utc").alias("last_instant"),
        )
    )


def compute_join_coverage(points: DataFrame) -> DataFrame:
    """Count the timestamps present in both feeds and in only one, per country and day."""
    has_price = col("has_price")
    has_generation = col("has_generation")
    timestamps = (
        points.filter(col("datetime_utc").isNotNull())
        .groupBy("country", "datetime_utc")
        .agg(
            bool_or(col("kind") == codes.PRICES).alias("has_price"),
            bool_or(col("kind") == codes.GENERATION).alias("has_generation"),
        )
    )
    return timestamps.groupBy(
        "country", utc.date("datetime_utc").alias("date_day")
    ).agg(
        count_if(has_price & has_generation).alias("n_both"),
        count_if(~has_generation).alias("n_price_only"),
        count_if(~has_price).alias("n_generation_only"),
    )


def revision_impact(
    generation_points: DataFrame, production_types: DataFrame
) -> DataFrame:
    """Return the timestamps where summing both original and revised values double-counts generation."""
    quantity = col("quantity_mw")
    versions = (
        silver.drop_null_quantities(generation_points)
        .groupBy(silver.GENERATION_ROW)
        .agg(F.max("landed_at").alias("at"))
    )
    type_totals = versions.groupBy("datetime_utc", "country", "psr_type").agg(
        count("*").alias("n_values"),
        exact.total(quantity).alias("kept"),
        F.max(struct("at", quantity)).quantity_mw.alias("latest"),
    )
    all_versions_total = exact.total("kept")
    latest_total = exact.total("latest")
    return (
        silver.with_type_attributes(type_totals, production_types)
        .groupBy("country", "datetime_utc")
        .agg(
            count_if(col("n_values") > 1).alias("n_revised_types"),
            all_versions_total.alias("kept_total_mw"),
            latest_total.alias("latest_total_mw"),
            gold.renewable_share(
                exact.total(gold.renewable_quantity("kept")), all_versions_total
            ).alias("kept_share_pct"),
            gold.renewable_share(
                exact.total(gold.renewable_quantity("latest")), latest_total
            ).alias("latest_share_pct"),
        )
        .filter(col("n_revised_types") > 0)
    )


def reconcile_by_country(
    table_name: str, source: DataFrame, target: DataFrame
) -> DataFrame:
    """Compare source and target row counts per country."""
    combined = source.select("country", lit(True).alias("is_source")).union(
        target.select("country", lit(False))
    )
    source_rows = count_if("is_source")
    target_rows = count_if(~col("is_source"))
    return combined.groupBy(lit(table_name).alias("table_name"), "country").agg(
        source_rows.alias("source_rows"),
        target_rows.alias("target_rows"),
        (source_rows == target_rows).alias("matches"),
    )


@dataclass(frozen=True)
class Hop:
    """A lineage step: a table, its source table, and whether their row counts should match."""

    table: str
    source: str
    one_to_one: bool


def reconcile_hops(
    tables: Mapping[str, DataFrame],
    source_counts: Mapping[str, int],
    hops: Sequence[Hop],
) -> DataFrame:
    """Compare source and target row counts per hop. ``matches`` is null unless the hop is one-to-one.

    Each of ``tables`` is scanned and counted once. ``source_counts`` covers sources that are not stored.
    """
    tagged_rows = union_by_name(
        table.select(lit(name).alias("name")) for name, table in tables.items()
    )
    row_counts = {name: count_if(col("name") == name) for name in tables}
    row_counts |= {
        name: lit(n_rows).cast("long") for name, n_rows in source_counts.items()
    }
    hop_results = (
        struct_of(
            table_name=lit(hop.table),
            source_rows=row_counts[hop.source],
            target_rows=row_counts[hop.table],
            matches=when(
                lit(hop.one_to_one), row_counts[hop.source] == row_counts[hop.table]
            ),
        )
        for hop in hops
    )
    return tagged_rows.agg(array(*hop_results).alias("lines")).select(inline("lines"))
