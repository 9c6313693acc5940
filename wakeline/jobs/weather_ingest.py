"""Poll the weather for all harbors, publish the events and verify the log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wakeline.jobs.publishing import PublishResult, Publisher
from wakeline.operators.events import encode_events
from wakeline.operators.polls import POLL_KEY, poll_outcomes, weather_events
from wakeline.operators.registry import select_harbors
from wakeline.operators.verification import (
    LAST_RECORD_DDL,
    get_last_records,
    verify_records,
)
from wakeline.plans.concurrent import run_concurrently
from wakeline.plans.joins import last_per_key
from wakeline.plans.scratch import materialize
from wakeline.schemas import WEATHER
from wakeline.sources import files
from wakeline.sources.logs import read_log
from wakeline.sources.tables import read_or_empty, replace_table
from wakeline.sources.weather_service import WeatherService


@dataclass(frozen=True)
class IngestResult:
    """The published events, polls that produced no event, and harbors whose latest log record is incomplete."""

    published: PublishResult
    skipped_polls: DataFrame
    unverified_harbors: DataFrame


def update_last_records(
    spark: SparkSession, log_path: str, state_dir: str
) -> DataFrame:
    """Upsert each location's latest log record into `state_dir`, reading only segments added since the last call."""
    version = int(files.read_text(spark, f"{state_dir}/version", default="0"))
    stored = read_or_empty(spark, f"{state_dir}/{version % 2}", LAST_RECORD_DDL)
    updates = get_last_records(
        read_log(
            spark,
            log_path,
            after=stored.agg(F.max("seq")).first()[0] if version else None,
        )
    )
    merged = last_per_key(stored.unionByName(updates), ["location"], ["seq"])
    records = replace_table(merged, f"{state_dir}/{(version + 1) % 2}")
    files.write_text(spark, f"{state_dir}/version", str(version + 1))
    return records


def run_weather_ingest(
    harbors: DataFrame,
    service: WeatherService,
    publisher: Publisher,
    harbor_id: str | None = None,
) -> IngestResult:
    """Fetch, normalize, publish and verify the weather for one or all harbors. Failures are isolated per harbor."""
    spark = harbors.sparkSession
    harbor_filter = lit(True) if harbor_id is None else col("harbor_id") == harbor_id
    harbors = select_harbors(harbors, harbor_id)

    polls = materialize(
        weather_events(
            poll_outcomes(service.ask(harbors).filter(harbor_filter), harbors)
        )
    )
    events = polls.filter("skipped IS NULL").drop("skipped").sort(*POLL_KEY)
    published, skipped = run_concurrently(
        spark,
        lambda: publisher.publish(encode_events(events, WEATHER), WEATHER),
        lambda: publisher.report(
            polls.filter("skipped IS NOT NULL").select(*POLL_KEY, "skipped"),
            "skipped_polls",
        ),
    )
    records = update_last_records(
        spark, publisher.log_of(WEATHER), f"{publisher.log_dir}/last_weather"
    )
    statuses = verify_records(records, harbors)
    return IngestResult(
        published,
        skipped,
        publisher.report(statuses.filter("status != 'ok'"), "unverified_harbors"),
    )
