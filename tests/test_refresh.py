"""End-to-end tests of the batch job, from handcrafted bronze files to the dashboard."""

from datetime import date

import pytest

from powermarket import schemas
from powermarket.operators import dashboard
from powermarket.operators.dashboard import ViewFilter
from powermarket.plans.refresh import full_refresh
from powermarket.plans.silver import FeedReport
from powermarket.sources.inputs import standard_production_types
from powermarket.sources.warehouse import Warehouse
from tests.support import documents as d
from tests.support import golden
from tests.support.compare import assert_same_rows
from tests.support.faults import stopped_at
from tests.support.tables import at, create_dataframe


@pytest.mark.parametrize("days", [0, 31])
def test_view_filter_rejects_out_of_range_lookback(days):
    with pytest.raises(ValueError, match="days"):
        ViewFilter(days=days)


def test_interrupted_refresh_replaces_all_tables_on_retry(spark, lake, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "rerun")
    types = standard_production_types(spark)
    full_refresh(
        lake,
        warehouse,
        types,
        listing=create_dataframe(
            spark, d.build_bronze_rows(golden.FILES), schemas.BRONZE_FILES
        ),
    )

    # Refetching both files returns empty responses, timestamped before the original ingestion.
    empty_responses = [
        (1, "prices", code, date(2024, 1, 7), at("2024-01-01T00"), "ok", "", None)
        for code in ("DE", "FR")
    ]
    responses_df = create_dataframe(spark, empty_responses, schemas.FEED_RESPONSES)
    for method, table in (("replace", lake.files), ("overwrite", lake.daily_summary)):
        with stopped_at(method, table):
            full_refresh(lake, warehouse, types, responses_df)
    full_refresh(lake, warehouse, types, responses_df)

    assert_same_rows(
        warehouse.table("fct_daily_summary"),
        [row for row in golden.DAILY_SUMMARY if row[0] != "DE"],
    )
    assert warehouse.table("dim_country").count() == 3
    assert lake.files.read().count() == len(golden.FILES)
    assert lake.parse_errors.read().isEmpty()
