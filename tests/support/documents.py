"""Builders for the synthetic market documents and bronze files used in tests."""

import io
import zipfile
from datetime import UTC, datetime

LANDED_AT = datetime(2024, 1, 8, 6, tzinfo=UTC)


def element(name: str, content: object | None) -> str:
    """Return an XML element, or an empty string if ``content`` is None."""
    return "" if content is None else f"<{name}>{content}</{name}>"


def period(
    points: dict,
    start: str | None = "2024-01-06T00:00Z",
    resolution: str | None = "PT60M",
    tag: str = "price.amount",
) -> str:
    """Build a Period element from ``points``, a mapping of position to value."""
    points_xml = "".join(
        element("Point", element("position", position) + element(tag, value))
        for position, value in points.items()
    )
    timing_xml = element("timeInterval", element("start", start)) + element(
        "resolution", resolution
    )
    return element("Period", timing_xml + points_xml)


def price_series(points: dict, **timing: str | None) -> str:
    return element("TimeSeries", period(points, **timing))


def generation_series(
    psr_type: str | None, points: dict, marker: str = "", **timing: str | None
) -> str:
    psr_type_xml = element("MktPSRType", element("psrType", psr_type))
    return element(
        "TimeSeries", marker + psr_type_xml + period(points, tag="quantity", **timing)
    )


def document(*series: str) -> bytes:
    body = "\n".join(series)
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<Document xmlns="urn:example">{body}</Document>\n'.encode()


def archive(*members: bytes, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive whose member names sort in reverse insertion order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for index, member in enumerate(members):
            zip_file.writestr(zipfile.ZipInfo(f"part_{9 - index}.dat"), member, method)
    return buffer.getvalue()


def build_feed_path(kind: str, day: str, filename: str) -> str:
    return f"entsoe/{kind}/dt={day}/{filename}"


def build_bronze_rows(
    files: dict[str, bytes], landed_at: datetime = LANDED_AT
) -> list[tuple]:
    """Build bronze file listing rows from a mapping of path to content."""
    return [(path, landed_at, len(content), content) for path, content in files.items()]
