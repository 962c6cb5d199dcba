"""Silver tables: typed, enriched with names and deduplicated.

Deduplication uses the whole row, so both original and revised values are kept. For one value
per key, see :mod:`powermarket.operators.versions`.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from powermarket import codes, schemas
from powermarket.functions.frames import drop_null_rows

PRICE_ROW = ["country", "datetime_utc", "price_eur_mwh"]
GENERATION_ROW = ["country", "datetime_utc", "psr_type", "quantity_mw"]
VALUE_COLUMNS = {codes.PRICES: "price_eur_mwh", codes.GENERATION: "quantity_mw"}


def price_points(points: DataFrame) -> DataFrame:
    """Select the price points from the combined feeds."""
    return points.filter(col("kind") == codes.PRICES).withColumnRenamed(
        "point_value", "price_eur_mwh"
    )


def generation_points(points: DataFrame) -> DataFrame:
    """Select the generation points from the combined feeds."""
    return points.filter(col("kind") == codes.GENERATION).withColumnRenamed(
        "point_value", "quantity_mw"
    )


def union_feeds(prices: DataFrame, generation: DataFrame) -> DataFrame:
    """Union both feeds with shared ``kind`` and ``point_value`` columns. Prices get a null production type."""
    prices = prices.withColumn("kind", lit(codes.PRICES))
    generation = generation.withColumn("kind", lit(codes.GENERATION))
    return generation.withColumnRenamed("quantity_mw", "point_value").unionByName(
        prices.withColumnRenamed("price_eur_mwh", "point_value"),
        allowMissingColumns=True,
    )


def silver_prices(points: DataFrame) -> DataFrame:
    """Deduplicate parsed price points. Nulls are kept and compare as equal."""
    return points.select(PRICE_ROW).distinct()


def build_silver_generation(
    points: DataFrame,
    production_types: DataFrame,
    renewable_codes: Collection[str] | None = None,
) -> DataFrame:
    """Deduplicate parsed generation points and add each production type's name and renewable flag."""
    enriched = with_type_attributes(
        points.select(GENERATION_ROW).distinct(), production_types, renewable_codes
    )
    return enriched.select(schemas.GENERATION.names)


def with_type_attributes(
    df: DataFrame,
    production_types: DataFrame,
    renewable_codes: Collection[str] | None = None,
) -> DataFrame:
    """Add ``psr_type_name`` and ``is_renewable``. Unmatched codes are kept and labelled as unknown.

    Whether biomass, waste or pumped storage is renewable is a matter of convention, so
    ``renewable_codes`` can override the flags in the code list.
    """
    if renewable_codes is None:
        is_renewable = coalesce("is_renewable", lit(False))
    else:
        is_renewable = col("psr_type").isin(list(renewable_codes))
    type_name = coalesce(
        "psr_type_name", concat(lit("Unknown ("), "psr_type", lit(")"))
    )
    # No join hint: Spark broadcasts the code list if its measured size allows, and shuffles it otherwise.
    joined = df.join(production_types, "psr_type", "left")
    return joined.withColumns(
        {"psr_type_name": type_name, "is_renewable": is_renewable}
    )


def drop_null_prices(df: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp or price."""
    return drop_null_rows(df, ["datetime_utc", "price_eur_mwh"])


def drop_null_quantities(df: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp or quantity."""
    return drop_null_rows(df, ["datetime_utc", "quantity_mw"])
