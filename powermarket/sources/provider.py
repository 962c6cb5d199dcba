"""Fetch feeds from the data provider through a caller-supplied client.

A client is a function ``client(kind, country, start, end)``. It returns one feed's raw response for
that time range, as text or bytes, or None if the provider has no data. It manages its own endpoint and
credentials. It runs on the executors, so a multi-year backfill is fetched the same way as a single day.
"""

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from powermarket.codes import FAILED, NO_DATA, OK
from powermarket.schemas import FEED_RESPONSES
from powermarket.session import register_pickle_by_value

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

Body = str | bytes | None
Client = Callable[[str, str, datetime, datetime], Body]


@dataclass(frozen=True)
class Provider:
    """A client with a concurrency limit and a retry policy.

    Retries use exponential backoff: the delay starts at ``first_pause_seconds`` and doubles each time.
    """

    client: Client
    connections: int = 8
    attempts: int = 3
    first_pause_seconds: float = 2.0

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch one ``feed_responses`` row for each ``kind``, ``country`` and UTC day ``dt`` in ``requests``.

        A failed fetch is recorded without aborting the others. Every action on the result calls the
        provider again, so materialize it before use.
        """

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for request in batch.to_dict("records"):
                    yield pd.DataFrame(
                        [
                            dict.fromkeys(FEED_RESPONSES.names)
                            | request
                            | self._respond(**request)
                        ]
                    )

        partitioned_requests = requests.select("kind", "country", "dt").repartition(
            self.connections
        )
        responses = partitioned_requests.mapInPandas(fetch_partition, FEED_RESPONSES)
        return responses.withColumn(
            "fetch_id", xxhash64("kind", "country", "dt", "fetched_at")
        )

    def _respond(self, kind: str, country: str, dt: date) -> dict:
        outcome, body = self._call(
            kind, country, datetime(dt.year, dt.month, dt.day, tzinfo=UTC)
        )
        body_column = "body_text" if isinstance(body, str) else "body_bytes"
        return {"fetched_at": datetime.now(UTC), "outcome": outcome, body_column: body}

    def _call(self, kind: str, country: str, start: datetime) -> tuple[str, Body]:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                body = self.client(kind, country, start, start + timedelta(days=1))
            except Exception as exc:
                # Log only the exception type: the message often contains the request, including the access token.
                log.warning(
                    "fetching %s of %s for %s failed: %s",
                    kind,
                    country,
                    start.date(),
                    type(exc).__name__,
                )
            else:
                return (NO_DATA if body is None else OK), body
        return FAILED, None
