"""Clients for the forecast and marine APIs, backed by live HTTP requests or recorded responses.

A service returns one row per request attempt for the given harbors; `wakeline.operators.polls` interprets the results.
"""

import json
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.plans.scratch import materialize

# The variables requested from each endpoint.
FORECAST_VARIABLES = (
    "temperature_2m",
    "precipitation",
    "weather_code",
    "visibility",
    "wind_speed_10m",
    "is_day",
    "wind_gusts_10m",
)
MARINE_VARIABLES = ("wave_height",)

# A transport takes a URL, query parameters and a timeout in seconds, and returns the status and body, or raises.
Transport = Callable[[str, dict, float], tuple[int, str]]

_ATTEMPT_SCHEMA = pa.schema(
    {
        "harbor_id": pa.string(),
        "endpoint": pa.string(),
        "attempt": pa.int32(),
        "status": pa.int32(),
        "body": pa.string(),
    }
)


class WeatherService(Protocol):
    def ask(self, harbors: DataFrame) -> DataFrame:
        """Return one row per attempt, with `harbor_id`, `polled_at`, `endpoint`, `attempt`, `status` and `body`."""


@dataclass(frozen=True)
class RecordedService:
    """Returns recorded attempts without delay, including those for unregistered harbors."""

    responses: DataFrame

    def ask(self, harbors: DataFrame) -> DataFrame:
        return self.responses


def http_get(url: str, parameters: dict, timeout: float) -> tuple[int, str]:
    """Send a GET request (the default transport). HTTP error responses are returned; only transport failures raise."""
    try:
        response = urlopen(f"{url}?{urlencode(parameters)}", timeout=timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpService:
    """Polls each harbor once from the executors, with up to `threads` concurrent requests per task."""

    forecast_url: str = "https://api.open-meteo.com/v1/forecast"
    marine_url: str = "https://marine-api.open-meteo.com/v1/marine"
    attempts: int = 3
    pause_seconds: float = 5
    timeout_seconds: float = 30
    threads: int = 4
    transport: Transport = http_get

    def ask(self, harbors: DataFrame) -> DataFrame:
        """Poll the harbors eagerly. Responses are materialized so that later actions do not resend the requests."""
        locations = harbors.select("harbor_id", "latitude", "longitude", "timezone")
        repartitioned = locations.repartition(
            harbors.sparkSession.sparkContext.defaultParallelism, "harbor_id"
        )
        attempts = repartitioned.mapInArrow(
            self._poll_batches, from_arrow_schema(_ATTEMPT_SCHEMA)
        )
        return materialize(attempts.withColumn("polled_at", lit(datetime.now(UTC))))

    def _poll_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                records = [
                    attempt
                    for attempts in pool.map(self.poll, batch.to_pylist())
                    for attempt in attempts
                ]
                yield pa.RecordBatch.from_pylist(records, _ATTEMPT_SCHEMA)

    def poll(self, harbor: dict) -> list[dict]:
        """Poll one harbor and return its attempts. Marine data is skipped without a forecast, being unusable alone."""
        records: list[dict] = []
        if self._request(
            harbor, "forecast", self.forecast_url, FORECAST_VARIABLES, records
        ):
            self._request(harbor, "marine", self.marine_url, MARINE_VARIABLES, records)
        return records

    def _request(
        self,
        harbor: dict,
        endpoint: str,
        url: str,
        variables: tuple[str, ...],
        records: list[dict],
    ) -> dict:
        """Fetch a JSON object with retries, appending each attempt to `records`. Return `{}` if all attempts fail."""
        parameters = {
            name: harbor[name] for name in ("latitude", "longitude", "timezone")
        }
        parameters |= {"forecast_days": 1, "current": ",".join(variables)}
        for attempt_number in range(1, self.attempts + 1):
            if attempt_number > 1:
                time.sleep(self.pause_seconds)
            attempt = {
                "harbor_id": harbor["harbor_id"],
                "endpoint": endpoint,
                "attempt": attempt_number,
            }
            records.append(attempt)
            try:
                attempt["status"], attempt["body"] = self.transport(
                    url, parameters, self.timeout_seconds
                )
                if attempt["status"] < 400 and isinstance(
                    payload := json.loads(attempt["body"]), dict
                ):
                    return payload
            except Exception as error:
                attempt.setdefault("body", f"{type(error).__name__}: {error}")
        return {}
