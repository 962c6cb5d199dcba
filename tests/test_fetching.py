"""Tests for fetching feeds. Clients are stubbed with synthetic responses, so no network calls are made."""

from collections import Counter
from datetime import date

import pytest

from powermarket.operators import monitoring
from powermarket.plans import bronze
from powermarket.sources.inputs import Inputs
from powermarket.sources.provider import Provider
from tests.support.compare import assert_same_rows

DAY = date(2024, 3, 10)


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    return Inputs(spark, str(tmp_path))


def wanted(spark, *countries: str, first_day: date = DAY):
    return monitoring.explode_date_ranges(
        monitoring.build_fetch_plan(spark, countries, first_day, DAY)
    )


def test_fetch_records_all_outcomes_and_continues_after_failures(spark, inputs):
    def client(kind, country, start, end):
        return {
            "NL": f"{kind} {start.isoformat()} {end.isoformat()}",
            "BE": b"PK\xff",
            "AT": "",
            "CH": None,
        }[country]

    counts = bronze.fetch(
        inputs,
        Provider(client, first_pause_seconds=0),
        wanted(spark, "NL", "BE", "AT", "CH", "XX"),
    )
    assert counts == {"ok": 6, "no_data": 2, "failed": 2}
    assert_same_rows(
        inputs.feed_responses.filter("kind = 'prices'").select(
            "country", "dt", "outcome", "body_text", "body_bytes"
        ),
        [
            (
                "NL",
                DAY,
                "ok",
                "prices 2024-03-10T00:00:00+00:00 2024-03-11T00:00:00+00:00",
                None,
            ),
            ("BE", DAY, "ok", None, b"PK\xff"),
            ("AT", DAY, "ok", "", None),
            ("CH", DAY, "no_data", None, None),
            ("XX", DAY, "failed", None, None),
        ],
    )


@pytest.mark.parametrize(("attempts", "outcome"), [(2, "failed"), (3, "ok")])
def test_fetch_retries_failed_requests(spark, attempts, outcome):
    call_counts = Counter()

    def flaky_client(*request):
        call_counts[request] += 1
        if call_counts[request] < 3:
            raise TimeoutError
        return "<Document/>"

    responses_df = Provider(
        flaky_client, attempts=attempts, first_pause_seconds=0
    ).fetch(wanted(spark, "NL"))
    assert_same_rows(responses_df.select("outcome"), [(outcome,)] * 2)


def test_refetch_plan_covers_exactly_the_missing_days(spark, inputs):
    def odd_days_client(_kind, _country, start, _end):
        return "<Document/>" if start.day % 2 else None

    bronze.fetch(
        inputs,
        Provider(odd_days_client),
        wanted(spark, "NL", first_day=date(2024, 3, 6)),
    )
    missing_df = monitoring.explode_date_ranges(
        monitoring.build_refetch_plan(inputs.feed_responses)
    )
    assert bronze.fetch(inputs, Provider(lambda *_: "<Document/>"), missing_df) == {
        "ok": 6,
        "no_data": 0,
        "failed": 0,
    }
    assert inputs.feed_responses.select("fetch_id").distinct().count() == 16

    empty_plan_df = monitoring.explode_date_ranges(
        monitoring.build_refetch_plan(inputs.feed_responses)
    )
    assert bronze.fetch(inputs, Provider(odd_days_client), empty_plan_df) == {
        "ok": 0,
        "no_data": 0,
        "failed": 0,
    }


def test_fetch_plan_rejects_reversed_date_range(spark):
    with pytest.raises(ValueError, match="after the last"):
        wanted(spark, "NL", first_day=date(2025, 1, 1))
