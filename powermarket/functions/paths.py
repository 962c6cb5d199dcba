"""Bronze layer path layout: one file per feed, day, country and format."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, regexp_extract, when

from powermarket import codes
from powermarket.functions.columns import ColumnOrName, as_column

# Folder under the bronze root that holds both feeds, named after the data provider.
PROVIDER_FOLDER = "entsoe"

_FEED_PATH_PATTERN = (
    rf"\A{PROVIDER_FOLDER}/({'|'.join(codes.FEEDS)})"
    r"/dt=((?!0000)\d{4}-\d{2}-\d{2})/([A-Z]{2})\.(xml|zip)\z"
)


def feed_folder(kind: str) -> str:
    """Return the path prefix shared by all files of a feed."""
    return f"{PROVIDER_FOLDER}/{kind}/"


def feed_path(
    kind: ColumnOrName, day: ColumnOrName, country: ColumnOrName, ext: ColumnOrName
) -> Column:
    """Build the path of a feed file, relative to the bronze root."""
    path_template = f"{PROVIDER_FOLDER}/%s/dt=%s/%s.%s"
    return format_string(
        path_template, kind, as_column(day).cast("string"), country, ext
    )


def parse_feed_path(path: ColumnOrName) -> dict[str, Column]:
    """Extract ``kind``, ``dt``, ``country`` and ``ext`` from a feed path; all are null for any other path."""
    kind, day, country, ext = (
        regexp_extract(path, _FEED_PATH_PATTERN, group) for group in (1, 2, 3, 4)
    )
    day = day.try_cast("date")
    is_feed_file = day.isNotNull()
    return {
        "kind": when(is_feed_file, kind),
        "dt": day,
        "country": when(is_feed_file, country),
        "ext": when(is_feed_file, ext),
    }
