"""Parser edge cases. All documents are synthetic, and many are intentionally corrupt."""

import zipfile
from datetime import date

import pytest
from pyspark.sql.functions import size

from powermarket import schemas
from powermarket.functions import archives
from powermarket.operators import layout, parsing, recovery
from tests.support import documents as d
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import at, create_dataframe

MIDNIGHT = at("2024-01-06T00:00")
VALID_DOCUMENT = d.document(d.price_series({1: 80}))
EXPECTED_POINTS = [(MIDNIGHT, 80.0)]
CONSUMPTION_MARKER = (
    '<outBiddingZone_Domain.mRID codingScheme="A01">10Y</outBiddingZone_Domain.mRID>'
)


def prices(points: dict, **period_kwargs) -> bytes:
    return d.document(d.price_series(points, **period_kwargs))


def wrapped(content: bytes, tag: str) -> bytes:
    """Return the document with its first `tag` element nested inside two wrapper elements."""
    partially_wrapped = content.decode().replace(
        f"<{tag}>", f"<Body note='>'>text<Part><{tag}>", 1
    )
    return partially_wrapped.replace(
        f"</{tag}>", f"</{tag}></Part><Other/></Body>", 1
    ).encode()


def build_archive_with_bad_checksum(
    valid_member: bytes, member_to_corrupt: bytes
) -> bytes:
    archive_bytes = d.archive(
        valid_member, member_to_corrupt, valid_member, method=zipfile.ZIP_STORED
    )
    return archive_bytes.replace(
        member_to_corrupt, member_to_corrupt.replace(b"2024", b"2025")
    )


# Case name -> (price file content, expected points).
READABLE_CASES = {
    "empty file": (b"", []),
    "byte-order mark": (b"\xef\xbb\xbf" + VALID_DOCUMENT, EXPECTED_POINTS),
    "byte-order mark alone": (b"\xef\xbb\xbf", []),
    "no series": (b"<Acknowledgement><Reason/></Acknowledgement>", []),
    "root that closes itself": (b"<Document a='>'/>\n", []),
    "root nested in itself": (
        b"<Document><Document></Document><Document/></Document>",
        [],
    ),
    "comment after the root": (
        VALID_DOCUMENT + b"<!-- </Document> -->\n<?done?>",
        EXPECTED_POINTS,
    ),
    "closing tag inside a comment": (
        VALID_DOCUMENT.replace(b"<Period>", b"<!-- </Document> --><Period>"),
        EXPECTED_POINTS,
    ),
    "closing tag inside CDATA": (
        VALID_DOCUMENT.replace(b"<Period>", b"<![CDATA[</Document>]]><Period>"),
        EXPECTED_POINTS,
    ),
    "lower-case tags": (
        VALID_DOCUMENT.replace(b"TimeSeries", b"timeseries").replace(
            b"Point", b"point"
        ),
        EXPECTED_POINTS,
    ),
    "prefixed tags": (
        VALID_DOCUMENT.replace(b"xmlns=", b"xmlns:m=").replace(
            b"Period>", b"m:Period>"
        ),
        EXPECTED_POINTS,
    ),
    "start without its wrapper": (
        VALID_DOCUMENT.replace(b"timeInterval>", b"x/>").replace(b"</x/>", b""),
        EXPECTED_POINTS,
    ),
    "attributes on a value": (
        VALID_DOCUMENT.replace(b"<price.amount>", b'<price.amount unit="MWh">'),
        EXPECTED_POINTS,
    ),
    "padded numbers": (prices({"\n\t 1 ": " 80\n"}), EXPECTED_POINTS),
    "signs and exponents": (prices({"+1": "+.8e2"}), EXPECTED_POINTS),
    "position, not order": (
        prices({4: -1, 1: 80}),
        [(at("2024-01-06T03:00"), -1.0), *EXPECTED_POINTS],
    ),
    "position zero": (
        prices({0: 5}, resolution="PT15M"),
        [(at("2024-01-05T23:45"), 5.0)],
    ),
    "point without a value": (prices({1: 80, 2: None}), EXPECTED_POINTS),
    "period without points": (prices({}), []),
    "a day is 24 hours at a clock change": (
        prices({3: 5}, start="2024-03-09T12:00Z", resolution="P1D"),
        [(at("2024-03-11T12:00"), 5.0)],
    ),
    "start with an offset": (
        prices({1: 80}, start="2024-01-06T05:30:00+05:30"),
        EXPECTED_POINTS,
    ),
    "start without a zone": (
        prices({1: 80}, start="2024-01-06T00:00"),
        EXPECTED_POINTS,
    ),
    "start in basic form": (
        prices({1: 80}, start="20240105T2300-0100"),
        EXPECTED_POINTS,
    ),
    "start with nanoseconds": (
        prices({1: 80}, start="2024-01-06T00:00:00.000000001Z"),
        EXPECTED_POINTS,
    ),
    "start that is a date": (prices({1: 80}, start="2024-01-06"), EXPECTED_POINTS),
    "empty start": (
        prices({1: 80, 2_000_000_000: 9}, start=""),
        [(None, 80.0), (None, 9.0)],
    ),
    "unknown resolution goes unchecked": (
        prices({"first": "n/e"}, resolution="PT1H"),
        [],
    ),
    "huge positions without a value": (
        prices({1: 80, 3_000_000_000: None, 10**400: None}),
        EXPECTED_POINTS,
    ),
    "far position without a value": (
        prices({1: 80, 99_999_999: None}, resolution="P1D"),
        EXPECTED_POINTS,
    ),
    "start at the end of a day": (
        prices({1: 80}, start="2024-01-05T24:00Z"),
        EXPECTED_POINTS,
    ),
    "start as a week date": (
        prices({1: 80}, start="2024-W01-6T00:00Z"),
        EXPECTED_POINTS,
    ),
    "start in a week that began the year before": (
        prices({1: 8}, start="2020W011"),
        [(at("2019-12-30T00"), 8.0)],
    ),
    "start as an ordinal date": (
        prices({1: 80}, start="2024-006T01:00+01"),
        EXPECTED_POINTS,
    ),
    "declared entity": (
        VALID_DOCUMENT.replace(
            b"<Document", b'<!DOCTYPE Document [<!ENTITY p "80">]><Document'
        ).replace(b">80<", b">&p;<"),
        EXPECTED_POINTS,
    ),
    "prefix in another alphabet": (
        VALID_DOCUMENT.replace(b"xmlns=", "xmlns:é=".encode()).replace(
            b"TimeSeries>", "é:TimeSeries>".encode()
        ),
        EXPECTED_POINTS,
    ),
    **{
        f"wrapped {tag}": (wrapped(VALID_DOCUMENT, tag), EXPECTED_POINTS)
        for tag in (
            "TimeSeries",
            "Period",
            "Point",
            "position",
            "price.amount",
            "start",
            "resolution",
        )
    },
    "one point of two wrapped": (
        wrapped(prices({1: 80, "01": 80}), "Point"),
        EXPECTED_POINTS * 2,
    ),
    "series as the root": (d.price_series({1: 80}).encode(), EXPECTED_POINTS),
    "series inside a comment": (
        VALID_DOCUMENT.replace(b"<Period>", b"<!-- <TimeSeries><Point/> --><Period>"),
        EXPECTED_POINTS,
    ),
    "archive named xml": (
        d.archive(VALID_DOCUMENT, b"", VALID_DOCUMENT),
        EXPECTED_POINTS * 2,
    ),
    "archive without members": (d.archive(), []),
}

# Case name -> (price file content, index of the first corrupt document, error reason).
CORRUPT_CASES = {
    "cut archive": (d.archive(VALID_DOCUMENT)[:-30], 0, "archive"),
    "only the archive's magic": (b"PK", 0, "archive"),
    "member with a bad checksum": (
        build_archive_with_bad_checksum(VALID_DOCUMENT, prices({1: 7})),
        1,
        "archive",
    ),
    "bad member between good ones": (
        d.archive(VALID_DOCUMENT, VALID_DOCUMENT[:-20], VALID_DOCUMENT),
        1,
        "xml",
    ),
    "invalid UTF-8 comes before bad XML": (
        VALID_DOCUMENT[:-20] + b"\xe9",
        0,
        "encoding",
    ),
    "white space alone": (b" \n", 0, "xml"),
    "plain text": (b"Service unavailable", 0, "xml"),
    "cut XML": (VALID_DOCUMENT[:-3], 0, "xml"),
    "text after the root": (VALID_DOCUMENT + b"0", 0, "xml"),
    "two documents in a row": (VALID_DOCUMENT + VALID_DOCUMENT, 0, "xml"),
    "text after a root that closes itself": (b"<Document/>x</Document>", 0, "xml"),
    "crossed tags": (
        VALID_DOCUMENT.replace(b"<Period>", b"<a><b></a></b><Period>"),
        0,
        "xml",
    ),
    "external entity": (
        b'<!DOCTYPE D [<!ENTITY e SYSTEM "file:///nowhere">]><D>&e;</D>',
        0,
        "xml",
    ),
    "double hyphen in a comment after the root": (
        VALID_DOCUMENT + b"<!-- a -- b -->",
        0,
        "xml",
    ),
    "text after a root with declarations": (
        b"<!DOCTYPE D [<!ELEMENT D ANY>]><D/>x",
        0,
        "xml",
    ),
    "wrapped point with a bad value": (
        wrapped(prices({1: "n/e"}), "Point"),
        0,
        "field",
    ),
    **{
        f"start {text}": (prices({1: 80}, start=text), 0, "field")
        for text in (
            "2024-01-05T24:01Z",
            "2024-W53-1",
            "2024-W00-1",
            "2023-366",
            "2024-000",
        )
    },
    "no start": (prices({1: 80}, start=None), 0, "field"),
    "no resolution": (prices({1: 80}, resolution=None), 0, "field"),
    "impossible date": (prices({1: 80}, start="2023-02-29T00:00Z"), 0, "field"),
    "impossible offset": (prices({1: 80}, start="2024-01-06T00:00+25:00"), 0, "field"),
    "word as start": (prices({1: 80}, start="today"), 0, "field"),
    "bad start under an unknown resolution": (
        prices({1: 80}, start="x", resolution="PT1H"),
        0,
        "field",
    ),
    "no position": (prices({1: 80, None: 70}), 0, "field"),
    "fractional position without a value": (prices({1: 80, "2.0": None}), 0, "field"),
    "position beyond the calendar": (
        prices({2_000_000_000: 80}, resolution="P1D"),
        0,
        "field",
    ),
    **{
        f"value {text!r}": (prices({1: 80, 2: None, 3: text}), 0, "field")
        for text in ("", " ", "-", "n/e", "1,5", "NaN", "inf", "1e999", "1d", "0x1p3")
    },
}


def listing(spark, kind: str, contents: list[bytes]):
    """Return a bronze files DataFrame with one row per item in `contents`, and the file paths."""
    paths = [
        d.build_feed_path(kind, f"{2000 + i}-01-06", "NL.xml")
        for i in range(len(contents))
    ]
    return (
        create_dataframe(
            spark,
            d.build_bronze_rows(dict(zip(paths, contents, strict=True))),
            schemas.BRONZE_FILES,
        ),
        paths,
    )


@pytest.fixture(scope="module")
def outcomes(spark):
    """Return (points, errors) per case, parsed in a single job to verify that files do not affect each other."""
    cases = READABLE_CASES | CORRUPT_CASES
    files_df, paths = listing(spark, "prices", [case[0] for case in cases.values()])
    parsed_df = parsing.parse_files(files_df)
    points = collect_rows(
        parsing.points(parsed_df).select("path", "datetime_utc", "point_value")
    )
    errors = collect_rows(
        parsing.get_parse_errors(parsed_df).select("path", "doc_index", "reason")
    )
    return {
        name: (
            [row[1:] for row in points if row[0] == path],
            [row[1:] for row in errors if row[0] == path],
        )
        for name, path in zip(cases, paths, strict=True)
    }


@pytest.mark.parametrize("case", READABLE_CASES)
def test_readable_edge_case_parses_without_errors(outcomes, case):
    assert outcomes[case] == (READABLE_CASES[case][1], [])


@pytest.mark.parametrize("case", CORRUPT_CASES)
def test_corrupt_file_keeps_only_documents_before_first_error(outcomes, case):
    _, doc_index, reason = CORRUPT_CASES[case]
    assert outcomes[case] == (EXPECTED_POINTS * doc_index, [(doc_index, reason)])


def test_consumption_and_untyped_series_are_skipped_without_validation(spark):
    content = d.document(
        d.generation_series("B10", {"x": "n/e"}, CONSUMPTION_MARKER, start=None),
        d.generation_series(None, {1: 5}, "<outBiddingZone_Domain.mRID/>"),
        d.generation_series(None, {1: "n/e"}),
        d.generation_series("\n b16 ", {1: 0, 2: None}),
        d.generation_series("", {1: -3}),
        d.generation_series("B04", {1: 9}, resolution="PT5M"),
    )
    parsed_df = parsing.parse_files(listing(spark, "generation", [content])[0])
    points_df = parsing.points(parsed_df).select(
        "series_index", "psr_type", "point_value"
    )
    assert_same_rows(points_df, [(3, "b16", 0.0), (4, "", -3.0)])
    expected_status_counts = {
        "consumption": 2,
        "untyped": 1,
        "unknown_resolution": 1,
        "no_value": 1,
        "kept": 2,
    }
    assert_same_rows(
        parsing.audit_skipped_points(parsed_df).select("fate", "n_points"),
        expected_status_counts.items(),
    )
    assert_same_rows(
        parsing.get_production_series(parsed_df).select("psr_type"),
        [("b16",), ("",), ("B04",)],
    )
    resolutions_df = parsing.summarize_resolutions(parsed_df).select(
        "resolution", "step_minutes", "n_periods"
    )
    assert_same_rows(resolutions_df, [("PT60M", 60, 2), ("PT5M", None, 1)])


def test_each_feed_reads_only_its_own_value_element(spark):
    content = d.document(
        d.generation_series("B16", {1: "n/e"}, CONSUMPTION_MARKER),
        d.price_series({1: 80}),
    )
    parsed_df = parsing.parse_files(listing(spark, "prices", [content])[0])
    assert_same_rows(
        parsing.explode_all_points(parsed_df).select("fate", "psr_type"),
        [("no_value", None), ("kept", None)],
    )


def test_only_valid_feed_paths_are_parsed(spark):
    valid_path = d.build_feed_path("prices", "2024-02-29", "NL.zip")
    invalid_paths = [
        *(
            d.build_feed_path("prices", "2024-01-06", name)
            for name in ("nl.xml", "NLD.xml", "NL.xml.tmp", "NL.xml\n")
        ),
        *(
            d.build_feed_path("prices", day, "NL.xml")
            for day in ("2023-02-29", "0000-01-01", "2024-1-6")
        ),
        d.build_feed_path("prices_trial", "2024-01-06", "NL.xml"),
        f"old/{valid_path}",
    ]
    files_df = create_dataframe(
        spark,
        d.build_bronze_rows(dict.fromkeys([valid_path, *invalid_paths], b"<cut")),
        schemas.BRONZE_FILES,
    )
    assert_same_rows(parsing.parse_files(files_df).select("path"), [(valid_path,)])


def test_psr_type_and_consumption_marker_are_found_in_nested_elements(spark):
    marker = "<outBiddingZone_Domain.mRID></outBiddingZone_Domain.mRID>"
    content = d.document(
        d.generation_series("B16", {1: 5}), d.generation_series("B10", {1: 9}, marker)
    )
    contents = [
        wrapped(content, "psrType"),
        wrapped(content, "outBiddingZone_Domain.mRID"),
    ]
    parsed_df = parsing.parse_files(listing(spark, "generation", contents)[0])
    assert_same_rows(
        parsing.points(parsed_df).select("psr_type", "point_value"), [("B16", 5.0)] * 2
    )


def test_reads_all_members_of_archive_over_1_gib_uncompressed(spark):
    members = [VALID_DOCUMENT + b" " * (4 << 20)] * 260 + [b"<cut", VALID_DOCUMENT]
    content = d.archive(*members)
    actual_df = parsing.documents(listing(spark, "prices", [content])[0]).select(
        "doc_index", "n_bytes"
    )
    assert_same_rows(actual_df, enumerate(map(len, members)))

    without_central_directory = content[: content.index(b"PK\x01\x02")]
    recovered_members = archives.salvaged_members(without_central_directory)
    assert all(
        body == member
        for (_, body, _), member in zip(recovered_members, members, strict=True)
    )


def test_first_corrupt_document_is_detected_across_batches(spark, monkeypatch):
    monkeypatch.setattr(archives, "_BYTES_PER_BATCH", 1000)
    parsed_df = parsing.parse_files(
        listing(
            spark,
            "prices",
            [d.archive(*[VALID_DOCUMENT] * 260, b"<cut", VALID_DOCUMENT, b"\xe9")],
        )[0]
    )
    actual_df = parsed_df.select("doc_index", size("series"), "error.reason")
    assert_same_rows(
        actual_df,
        [*((doc_index, 1, None) for doc_index in range(260)), (260, None, "xml")],
    )


def test_layout_audit_counts_elements_at_any_depth_in_well_formed_documents(spark):
    nonstandard_doc = '\ufeff<D><!-- <Point/> --><m:Body a="1"><TimeSeries><start/><START/></TimeSeries></m:Body></D>'.encode()
    standard_doc = b"<D><TimeSeries><Period><Point/></Period></TimeSeries></D>"
    files_df, _ = listing(
        spark,
        "prices",
        [
            d.archive(b"<cut", standard_doc, standard_doc),
            nonstandard_doc,
            b"",
            b"<D>\xe9</D>",
            b"<Point/>",
        ],
    )
    first_day, second_day, last_day = (date(year, 1, 6) for year in (2000, 2001, 2004))
    expected = [
        ("d", 3, 2, first_day, second_day, False),
        *(
            (f"d/timeseries{suffix}", 2, 1, first_day, first_day, False)
            for suffix in ("", "/period", "/period/point")
        ),
        ("d/body", 1, 1, second_day, second_day, False),
        ("d/body/timeseries", 1, 1, second_day, second_day, True),
        ("d/body/timeseries/start", 2, 1, second_day, second_day, True),
        ("point", 1, 1, last_day, last_day, True),
    ]
    assert_same_rows(
        layout.audit_layout(files_df), [("prices", *row) for row in expected]
    )


def test_recovery_returns_exactly_the_complete_values_at_every_truncation_offset(spark):
    values = {1: 1139.36, 2: -20.5, 4: 7000.0}
    content = d.document(
        d.generation_series("B10", {1: 5}, CONSUMPTION_MARKER),
        d.generation_series("B16", values),
    )
    offsets = range(1, len(content.rstrip()))
    files_df, paths = listing(
        spark, "generation", [content[:offset] for offset in offsets]
    )
    expected = [
        (path, "B16", at(f"2024-01-06T0{position - 1}:00"), value)
        for path, offset in zip(paths, offsets, strict=True)
        for position, value in values.items()
        if f">{value}<".encode() in content[:offset]
    ]
    recovered_df = recovery.recover_points(files_df).select(
        "path", "psr_type", "datetime_utc", "point_value"
    )
    assert_same_rows(recovered_df, expected)


def test_recovery_handles_encoding_xml_field_and_archive_errors(spark):
    two_point_doc = prices({1: 80, 2: 70})
    cases = [
        (two_point_doc, []),
        (two_point_doc.replace(b"urn", b"\xe9"), [(0, 80.0), (0, 70.0)]),
        (
            two_point_doc.replace(b"</Point>", b"").replace(
                b"<Point>", b"<m:POINT id='1'>"
            ),
            [(0, 80.0), (0, 70.0)],
        ),
        (
            two_point_doc.replace(b"<Point>", b"& <!-- <Point>", 1).replace(
                b"</Point>", b"</Point> -->", 1
            ),
            [(0, 70.0)],
        ),
        (prices({1: "n/e", "x": 60, 3: 70}), [(0, 70.0)]),
        (prices({1: 80}, start="never"), []),
        (d.archive(two_point_doc, b"<cut", VALID_DOCUMENT), [(2, 80.0)]),
        (
            d.archive(VALID_DOCUMENT, two_point_doc)[:-60],
            [(0, 80.0), (1, 80.0), (1, 70.0)],
        ),
        (
            d.archive(two_point_doc, method=zipfile.ZIP_STORED).partition(b"70<")[0]
            + b"7",
            [(0, 80.0)],
        ),
    ]
    files_df, paths = listing(spark, "prices", [content for content, _ in cases])
    expected = [
        (path, *point)
        for path, (_, points) in zip(paths, cases, strict=True)
        for point in points
    ]
    assert_same_rows(
        recovery.recover_points(files_df).select("path", "doc_index", "point_value"),
        expected,
    )
