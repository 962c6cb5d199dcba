"""Audit the XML element paths in feed documents to detect provider schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode_outer, get, reverse, size, split, when

from powermarket.functions import elements
from powermarket.functions.columns import lookup
from powermarket.operators import parsing

# The expected parent of each data element. A time series must be a direct child of the root, whatever the root's name.
EXPECTED_PARENTS = {
    "period": "timeseries",
    "outbiddingzone_domain.mrid": "timeseries",
    "point": "period",
    "resolution": "period",
    "position": "point",
    "price.amount": "point",
    "quantity": "point",
    "start": "timeinterval",
    "psrtype": "mktpsrtype",
}


def audit_layout(files: DataFrame) -> DataFrame:
    """Report element counts, file counts and date ranges per feed and element path, flagging unexpected parents.

    Includes every well-formed document, even if it has invalid fields or follows an invalid document.
    """
    documents = parsing.unpack_files(files, ["kind", "dt"])
    counts = explode_outer(elements.count_element_paths("body")).alias(
        "element_path", "n"
    )
    by_file = documents.select("path", "kind", "dt", counts).groupBy(
        "path", "kind", "dt", "element_path"
    )
    by_element_path = (
        by_file.agg(F.sum("n").alias("n"))
        .filter("n > 0")
        .groupBy("kind", "element_path")
    )

    reversed_path = reverse(split("element_path", "/"))
    expected_parent = lookup(EXPECTED_PARENTS, reversed_path[0])
    is_displaced = when(
        reversed_path[0] == "timeseries", size(reversed_path) != 2
    ).otherwise(
        expected_parent.isNotNull() & ~expected_parent.eqNullSafe(get(reversed_path, 1))
    )
    return by_element_path.agg(
        F.sum("n").alias("n_elements"),
        count("*").alias("n_files"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    ).withColumn("is_displaced", is_displaced)
