"""Convert fetch responses and file listings into bronze store rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from powermarket import codes, schemas
from powermarket.functions import archives, paths

# The kind assigned to files whose path does not match the feed path pattern.
UNRECOGNIZED_KIND = "stray"

# Sort order for landings of the same path. Files that were not fetched have null fetch columns and sort first.
_LANDING_ORDER = ["fetched_at", "fetch_id", "modification_time"]
LANDING_KEY = ["path", *_LANDING_ORDER]


def response_body() -> Column:
    """Return the response payload as bytes, or null if there is none."""
    return coalesce("body_bytes", col("body_text").cast("binary"))


def responses_as_files(responses: DataFrame) -> DataFrame:
    """Convert successful responses to bronze store rows without modifying or validating their payloads."""
    ext = when(archives.is_zip("body_bytes"), "zip").otherwise("xml")
    body = response_body()
    return (
        responses.filter((col("outcome") == codes.OK) & body.isNotNull())
        .withColumns(
            {
                "path": paths.feed_path("kind", "dt", "country", ext),
                "ext": ext,
                "modification_time": col("fetched_at"),
                "size_bytes": octet_length(body).cast("long"),
                "content": body,
            }
        )
        .select(schemas.BRONZE_STORE.names)
    )


def listing_as_files(listing: DataFrame) -> DataFrame:
    """Convert a directory listing to bronze store rows with null fetch metadata."""
    keys = paths.parse_feed_path("path")
    null_fetch_columns = {
        "fetch_id": lit(None).cast("long"),
        "fetched_at": lit(None).cast("timestamp"),
    }
    columns = {
        **keys,
        "kind": coalesce(keys["kind"], lit(UNRECOGNIZED_KIND)),
        **null_fetch_columns,
    }
    return listing.withColumns(columns).select(schemas.BRONZE_STORE.names)


def classify_landings(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each distinct landing in ``files``, without its payload, with an ``effect``: adds, replaces or none.

    For each path, the latest fetch among the incoming and stored landings takes precedence, even over a
    newer file that was not fetched. Only paths and timestamps are shuffled, and no stored payload is read.
    """
    version = struct(*_LANDING_ORDER)
    incoming = files.select("kind", "dt", *LANDING_KEY).distinct()
    joined = incoming.join(
        stored.select("path", version.alias("stored")).hint("merge"), "path", "left"
    )
    is_latest = version == F.max(version).over(Window.partitionBy("path"))
    effect = when(is_latest & isnull("stored"), "adds").when(
        is_latest & (version > col("stored")), "replaces"
    )
    return joined.select(*incoming.columns, effect.otherwise("none").alias("effect"))


def filter_by_landings(files: DataFrame, landings: DataFrame, how: str) -> DataFrame:
    """Filter ``files`` with a null-safe semi or anti join to ``landings`` on the landing key."""
    listed = landings.toDF(*(f"listed_{name}" for name in landings.columns))
    return files.join(
        listed,
        [col(name).eqNullSafe(col(f"listed_{name}")) for name in LANDING_KEY],
        how,
    )


def compute_fingerprints(files: DataFrame) -> DataFrame:
    """Return the keys, fetch ID, content size and SHA-256 hash of each stored file."""
    return files.select(
        "path",
        "kind",
        "dt",
        "country",
        "ext",
        "fetch_id",
        octet_length("content").cast("long").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
    )
