"""Parse raw feed files into time series points.

Files are unpacked into one row per document and repartitioned by path. Raw payloads compress so well
that stored size is a poor estimate of parsing cost. This single shuffle reduces skew and co-locates
each file's documents, which is needed to find the file's first invalid document.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    octet_length,
    posexplode,
    row_number,
    sha2,
    struct,
    when,
)

from powermarket.functions import archives, elements, fields, markup, paths

KEPT = "kept"
POINT_INDEX_COLUMNS = ["doc_index", "series_index", "period_index", "point_index"]


def feed_files(files: DataFrame, kind: str | None = None) -> DataFrame:
    """Filter a listing to feed files, optionally of one ``kind``, and add the keys parsed from their paths."""
    if kind:
        files = files.filter(col("path").startswith(paths.feed_folder(kind)))
    return files.withColumns(paths.parse_feed_path("path")).filter(
        col("dt").isNotNull()
    )


def build_inventory(files: DataFrame) -> DataFrame:
    """List every file with its path keys, whether it is accepted for parsing and whether it is a ZIP archive."""
    return files.withColumns(paths.parse_feed_path("path")).select(
        "path",
        col("dt").isNotNull().alias("accepted"),
        "kind",
        "dt",
        "country",
        "ext",
        col("size_bytes").alias("n_bytes"),
        archives.is_zip("content").alias("is_zip"),
    )


def unpack_files(
    files: DataFrame, keep: list[str], reader: archives.ArchiveReader = archives.members
) -> DataFrame:
    """Extract documents from feed files and repartition by ``path``, passing through the ``keep`` columns."""
    return archives.extract_documents(
        feed_files(files).select("path", *keep, "content"), reader
    ).repartition("path")


def documents(files: DataFrame) -> DataFrame:
    """Return one row per readable feed document, with its size, hash and UTF-8 validity."""
    body = col("body")
    return (
        archives.extract_documents(feed_files(files).select("path", "content"))
        .filter(body.isNotNull())
        .select(
            "path",
            "doc_index",
            "member_name",
            octet_length(body).cast("long").alias("n_bytes"),
            sha2(body, 256).alias("sha256"),
            is_valid_utf8(body.cast("string")).alias("is_utf8"),
        )
    )


def validate_documents(
    files: DataFrame, keep: tuple[str, ...], reader: archives.ArchiveReader
) -> DataFrame:
    """Parse every document, adding ``series``, ``error`` and ``first_bad``.

    ``first_bad`` holds the document index and reason of the file's first error, and is null for earlier documents.
    """
    keys = ["kind", "dt", "country", "modification_time", *keep]
    # A generator hides the expression from filter pushdown, which would parse every document twice.
    parsed = unpack_files(files, keys, elements.with_entity_expansion(reader)).select(
        "*", inline(_document_parse_expr())
    )
    running_window = Window.partitionBy("path", "modification_time").orderBy(
        "doc_index"
    )
    error_info = when(isnotnull("error"), struct("doc_index", "error.reason"))
    return parsed.withColumn("first_bad", F.min(error_info).over(running_window))


def parse_files(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse feed files into one row per document, up to and including each file's first invalid document.

    Valid documents have ``series``, and the invalid one has an ``error`` with a reason and a message. Every
    file has a row with ``doc_index`` 0. ``keep`` names additional columns of the listing to pass through.
    """
    validated = validate_documents(files, keep, archives.members)
    retained = validated.filter(
        isnull("first_bad") | (col("doc_index") == col("first_bad.doc_index"))
    )
    valid_series = when(isnull("error"), col("series"))
    return retained.withColumn("series", valid_series).drop(
        "member_name", "body", "fault", "first_bad"
    )


def get_parse_errors(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the files that failed parsing, with the index and error of their first invalid document."""
    return parsed.filter(isnotnull("error")).select(
        "path", "kind", "doc_index", "error.*", *extra_columns
    )


def series(parsed: DataFrame) -> DataFrame:
    """Explode valid parsed documents into one row per time series, including skipped series."""
    return _explode_children(parsed.drop("error"), "series", "series_index")


def periods(parsed: DataFrame) -> DataFrame:
    """Explode valid parsed documents into one row per period, including skipped periods."""
    return _explode_children(series(parsed), "periods", "period_index")


def explode_all_points(parsed: DataFrame) -> DataFrame:
    """Explode valid parsed documents into one row per point, with ``fate`` set to "kept" or the drop reason."""
    return _explode_children(periods(parsed), "points", "point_index").withColumn(
        "fate", _point_status()
    )


def points(parsed: DataFrame) -> DataFrame:
    """Return the retained points of both feeds, including duplicates, with their indexes in the source file."""
    timestamp = fields.point_time(col("start"), col("step_minutes"), col("position"))
    return (
        explode_all_points(parsed)
        .filter(col("fate") == KEPT)
        .select(
            "path",
            *POINT_INDEX_COLUMNS,
            "kind",
            "country",
            "psr_type",
            "step_minutes",
            timestamp.alias("datetime_utc"),
            col("value").alias("point_value"),
            "dt",
            col("modification_time").alias("landed_at"),
        )
    )


def audit_skipped_points(parsed: DataFrame) -> DataFrame:
    """Count points and files per feed, country and point status (``fate``)."""
    per_file = (
        explode_all_points(parsed).groupBy("kind", "country", "fate", "path").count()
    )
    return per_file.groupBy("kind", "country", "fate").agg(
        F.sum("count").alias("n_points"), count("*").alias("n_files")
    )


def summarize_resolutions(parsed: DataFrame) -> DataFrame:
    """Return the period count and date range of each resolution per feed and country.

    ``step_minutes`` is null for a resolution whose periods are skipped.
    """
    return (
        periods(parsed)
        .filter(col("skipped_as").isNull())
        .groupBy("kind", "country", "resolution", "step_minutes")
        .agg(
            count("*").alias("n_periods"),
            F.min("dt").alias("first_day"),
            F.max("dt").alias("last_day"),
        )
    )


def get_production_series(parsed: DataFrame) -> DataFrame:
    """Return the generation series that have a production type and are not marked as consumption."""
    production = series(parsed).filter(
        col("psr_type").isNotNull() & col("skipped_as").isNull()
    )
    return production.select(
        "path", "doc_index", "series_index", "country", "dt", "psr_type"
    )


def sample_errors(parse_errors: DataFrame, size: int = 10) -> DataFrame:
    """Return each feed's first ``size`` invalid files by path, with its total number of invalid files."""
    totals = parse_errors.groupBy("kind").agg(count("*").alias("n_bad_files"))
    # Spark applies the rank limit before the shuffle, so each task emits at most ``size`` rows per feed.
    rank = row_number().over(Window.partitionBy("kind").orderBy("path"))
    sample = parse_errors.withColumn("sample_rank", rank).filter(
        col("sample_rank") <= size
    )
    return sample.join(totals, "kind").select(
        "kind", "sample_rank", "path", "n_bad_files", "message"
    )


@cache
def _document_parse_expr() -> Column:
    """Build the parsing expression. It is large enough to be worth caching per process."""
    return markup.parse_documents(array(struct("body", "fault")), col("kind"))


def _explode_children(
    parents: DataFrame, array_column: str, index_column: str
) -> DataFrame:
    """Explode and flatten the structs in ``array_column``, storing each element's position in ``index_column``."""
    exploded = parents.select(
        "*", posexplode(array_column).alias(index_column, "child")
    )
    return exploded.select("*", "child.*").drop(array_column, "child")


def _point_status() -> Column:
    return coalesce(
        "skipped_as",
        when(col("step_minutes").isNull(), "unknown_resolution")
        .when(col("value").isNull(), "no_value")
        .otherwise(KEPT),
    )
