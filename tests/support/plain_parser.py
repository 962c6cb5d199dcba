"""Reference bronze parser built on the standard library, used to validate the Spark jobs."""

import io
import math
import re
import zipfile
import zlib
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple
from xml.etree import ElementTree

from powermarket.codes import RESOLUTION_MINUTES

_FEED_FILE = re.compile(
    r"entsoe/(prices|generation)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/([A-Z]{2})\.(?:xml|zip)"
)
_VALUE_TAGS = {"prices": "price.amount", "generation": "quantity"}


class Point(NamedTuple):
    place: tuple[int, int, int, int]
    fate: str
    psr_type: str | None
    resolution: str | None
    step_minutes: int | None = None
    instant: datetime | None = None
    value: float | None = None


@dataclass
class FeedFile:
    path: str
    kind: str
    day: date
    country: str
    landed_at: datetime
    members: list[tuple[str | None, bytes]] = field(default_factory=list)
    points: list[Point] = field(default_factory=list)
    error: tuple[int, str] | None = None

    @property
    def kept(self) -> list[Point]:
        return [point for point in self.points if point.fate == "kept"]


def parse_listing(rows: list[dict]) -> list[FeedFile]:
    """Parse each feed file in a bronze listing up to its first invalid document, skipping other paths."""
    files = []
    for row in rows:
        try:
            kind, day, country = _FEED_FILE.fullmatch(row["path"]).groups()
            file = FeedFile(
                row["path"],
                kind,
                date.fromisoformat(day),
                country,
                row["modification_time"],
            )
        except (AttributeError, ValueError):
            continue
        _unpack(file, row["content"])
        _parse_members(file)
        files.append(file)
    return files


def _unpack(file: FeedFile, content: bytes) -> None:
    if not content.startswith(b"PK"):
        file.members.append((None, content))
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entry in archive.infolist():
            file.members.append((entry.filename, archive.read(entry)))
    except (zipfile.BadZipFile, zlib.error):
        file.error = (len(file.members), "archive")


def _parse_members(file: FeedFile) -> None:
    error_reasons = {
        UnicodeDecodeError: "encoding",
        ElementTree.ParseError: "xml",
        ValueError: "field",
    }
    for doc_index, (_, body) in enumerate(file.members):
        try:
            text = body.decode("utf-8-sig")
            file.points += (
                list(_iter_points(file.kind, doc_index, ElementTree.fromstring(text)))
                if text
                else []
            )
        except tuple(error_reasons) as exc:
            file.error = (doc_index, error_reasons[type(exc)])
            return


def _iter_points(kind: str, doc_index: int, root: ElementTree.Element):
    for node in root.iter():
        node.tag = node.tag.rpartition("}")[2].lower()
    for series_index, series in enumerate(root.iter("timeseries")):
        psr_type = _text(series, "psrtype") if kind == "generation" else None
        drop_reason = _get_series_drop_reason(series) if kind == "generation" else None
        for period_index, period in enumerate(series.iter("period")):
            start, resolution = (None, None) if drop_reason else _parse_timing(period)
            step_minutes = RESOLUTION_MINUTES.get(resolution)
            for point_index, point in enumerate(period.iter("point")):
                indices = (doc_index, series_index, period_index, point_index)
                if step_minutes is None:
                    yield Point(
                        indices,
                        drop_reason or "unknown_resolution",
                        psr_type,
                        resolution,
                    )
                    continue
                offset = timedelta(minutes=step_minutes) * (
                    int(_get_required_text(point, "position")) - 1
                )
                value = _parse_float(_text(point, _VALUE_TAGS[kind]))
                status = "no_value" if value is None else "kept"
                yield Point(
                    indices,
                    status,
                    psr_type,
                    resolution,
                    step_minutes,
                    start and start + offset,
                    value,
                )


def _get_series_drop_reason(series: ElementTree.Element) -> str | None:
    tags = {node.tag for node in series.iter()}
    if "outbiddingzone_domain.mrid" in tags:
        return "consumption"
    return None if "psrtype" in tags else "untyped"


def _parse_timing(period: ElementTree.Element) -> tuple[datetime | None, str]:
    text = _get_required_text(period, "start")
    start = datetime.fromisoformat(text) if text else None
    if start and not start.tzinfo:
        start = start.replace(tzinfo=UTC)
    return start, _get_required_text(period, "resolution")


def _parse_float(text: str | None) -> float | None:
    if text is not None and not math.isfinite(float(text)):
        raise ValueError(text)
    return None if text is None else float(text)


def _text(parent: ElementTree.Element, tag: str) -> str | None:
    return next(((node.text or "").strip() for node in parent.iter(tag)), None)


def _get_required_text(parent: ElementTree.Element, tag: str) -> str:
    text = _text(parent, tag)
    if text is None:
        raise ValueError(f"no {tag}")
    return text
