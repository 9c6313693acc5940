"""Boat traffic, harbor camera and marine weather jobs."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import crossings, incremental
from wakeline.jobs.batch_analytics import quarantine_bad_lines, run_batch_analytics
from wakeline.jobs.crossings import Site
from wakeline.jobs.detectors import run_detector_evaluation, run_detector_training
from wakeline.jobs.harbor_topics import HARBOR_ANALYTICS, run_harbor_topics
from wakeline.jobs.publishing import Publisher, export_ship_log, publish_events
from wakeline.jobs.streaming_analytics import run_streaming_analytics, run_weather_watch
from wakeline.jobs.suitability import run_suitability
from wakeline.jobs.weather_ingest import run_weather_ingest
from wakeline.ml.colour_detector import ColourDetector
from wakeline.ml.detectors import OnnxDetector, PixelDetector, bright_patches
from wakeline.ml.features import SEED, TEST_FRACTION
from wakeline.ml.tree import MAX_DEPTH
from wakeline.operators.pictures import Detector, downsample_frames
from wakeline.operators.registry import select_harbors, get_topics
from wakeline.queries.catalog import QUERIES
from wakeline.schemas import FEEDS, TABLES, Feed
from wakeline.session import IMAGE_SETTINGS, get_session
from wakeline.sources.broker import KafkaBroker, TableBroker
from wakeline.sources.logs import read_log, stream_log
from wakeline.sources.tables import load, load_tables, replace_table
from wakeline.sources.weather_service import HttpService, RecordedService
from wakeline.streaming.gate import parse_frames
from wakeline.streaming.runs import StreamRun, supervised
from wakeline.streaming.ships import ANALYTICS
from wakeline.streaming.weather import hourly_suitability_table

Job = Callable[[SparkSession, Namespace], int | None]


def _build_publisher(args: Namespace) -> Publisher:
    stored = Publisher.to_folder(args.output)
    return Publisher(stored.log_dir, KafkaBroker(args.kafka)) if args.kafka else stored


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.output, args.checkpoints, args.interval, args.drain)


def _read_message_stream(
    spark: SparkSession, args: Namespace, source: str
) -> DataFrame:
    if args.kafka:
        return (
            KafkaBroker(args.kafka)
            .subscribe(spark, source.split(","))
            .drop("topic", "message_key")
        )
    return stream_log(spark, source)


def resolve_feed_source(spark: SparkSession, args: Namespace, feed: Feed) -> str:
    """What a feed is read from: the named source, else the chosen harbors' topics, else the default topic."""
    if named := getattr(args, feed.name):
        return named
    if args.tables and args.kafka:
        return ",".join(
            get_topics(
                select_harbors(load(spark, args.tables, "harbors"), args.harbor), [feed]
            )
        )
    if args.harbor:
        raise ValueError(
            "--harbor selects topics, so it needs --kafka and the registry in --tables"
        )
    return feed.default_topic


def _read_feed_streams(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    return [
        _read_message_stream(spark, args, resolve_feed_source(spark, args, feed))
        for feed in FEEDS.values()
    ]


def _load_detector(spark: SparkSession, model: str | None) -> Detector:
    if model is None:
        return bright_patches
    return (
        ColourDetector.load(spark, model)
        if model.endswith(".json")
        else OnnxDetector(model)
    )


def batch_analytics(spark: SparkSession, args: Namespace) -> None:
    """Turn the ship and weather logs into stored tables of events, traffic, occupancy and enriched events."""
    run_batch_analytics(
        spark, args.ship_log, args.weather_log, args.output, args.preview
    )


def streaming_analytics(spark: SparkSession, args: Namespace) -> None:
    """Archive both message streams and keep traffic, occupancy and enriched events current."""
    run_streaming_analytics(
        *_read_feed_streams(spark, args), _build_stream_run(args), args.console
    )
    ANALYTICS.fold(spark, _build_stream_run(args))


def harbor_topics(spark: SparkSession, args: Namespace) -> None:
    """Consume each harbor's own topics and keep its archives, traffic, occupancy and enriched events current."""
    broker = KafkaBroker(args.kafka) if args.kafka else TableBroker(args.messages)
    harbors = load(spark, args.tables, "harbors")
    run_harbor_topics(
        partial(broker.subscribe, spark), harbors, _build_stream_run(args), args.harbor
    )
    HARBOR_ANALYTICS.fold(spark, _build_stream_run(args))


def weather_watch(spark: SparkSession, args: Namespace) -> None:
    """Keep current conditions, hourly suitability and weather alerts up to date from both message streams."""
    run_weather_watch(
        *_read_feed_streams(spark, args), _build_stream_run(args), args.model
    )
    hourly_suitability_table(spark, _build_stream_run(args)).fold()


def update_tables(spark: SparkSession, args: Namespace) -> None:
    """Bring the ship archive, hourly weather and hourly traffic up to date from the logs."""
    archives = load_tables(spark, args.tables, "ship_events", "weather_readings")
    incremental.run_updates(
        *archives, args.ship_log, args.weather_log, args.output, args.overlap
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Store a log's good lines as a table, set the faulty ones aside, and count those by reason."""
    harbors = load(spark, args.tables, "harbors")
    faulty = quarantine_bad_lines(
        read_log(spark, args.log), FEEDS[args.feed], harbors, args.output
    )
    faulty.groupBy("reason").count().show()


def export(spark: SparkSession, args: Namespace) -> None:
    """Append the ship archive to a JSON-line log."""
    export_ship_log(load(spark, args.tables, "ship_events"), args.output)


def suitability(spark: SparkSession, args: Namespace) -> None:
    """Train the small-craft suitability tree, score every hour and print the model's quality."""
    choices = {
        "test_share": args.test_share,
        "seed": args.seed,
        "harbor_id": args.harbor,
    }
    result = run_suitability(
        spark, args.tables, args.max_depth, args.save, args.output, **choices
    )
    print(json.dumps(result.metrics, indent=2))


def weather_ingest(spark: SparkSession, args: Namespace) -> int:
    """Poll, publish and verify the weather. Ends with status 1 if a harbor's last record is missing or incomplete."""
    service = (
        RecordedService(load(spark, args.tables, "weather_responses"))
        if args.recorded
        else HttpService()
    )
    result = run_weather_ingest(
        load(spark, args.tables, "harbors"),
        service,
        _build_publisher(args),
        args.harbor,
    )
    return 0 if result.unverified_harbors.isEmpty() else 1


def publish(spark: SparkSession, args: Namespace) -> None:
    """Complete the envelopes of JSON records, log them and send them to their harbors' topics."""
    publish_events(
        read_log(spark, args.records),
        args.feed,
        load(spark, args.tables, "harbors"),
        _build_publisher(args),
    )


def detection_crossings(spark: SparkSession, args: Namespace) -> None:
    """Publish the enters and exits found in raw tile detections."""
    detections, ticks = load_tables(spark, args.tables, "detections", "ticks")
    crossings.run_detection_crossings(
        detections,
        ticks,
        Site.load(spark, args.tables),
        _build_publisher(args),
        args.segment,
    )


def video_crossings(spark: SparkSession, args: Namespace) -> None:
    """Publish the enters and exits found in decoded frames."""
    frames = load(spark, args.tables, "frames")
    site = Site.load(spark, args.tables)
    detector = (
        _load_detector(spark, args.model) if args.model else PixelDetector.fit(frames)
    )
    crossings.run_video_crossings(
        downsample_frames(frames), detector, site, _build_publisher(args), args.segment
    )


def clip_crossings(spark: SparkSession, args: Namespace) -> None:
    """Publish the enters and exits found in stored clips of packed pictures."""
    frames = load(spark, args.tables, "video_frames")
    site = Site.load(spark, args.tables)
    detector = _load_detector(spark, args.model)
    crossings.run_video_crossings(
        frames, detector, site, _build_publisher(args), args.segment, packed=True
    )


def live_video(spark: SparkSession, args: Namespace) -> None:
    """Publish enters and exits from a stream of packed pictures."""
    pictures = spark.readStream.schema(TABLES["video_frames"]).parquet(
        args.pictures, recursiveFileLookup=True
    )
    site = Site.load(spark, args.tables)
    publisher = _build_publisher(args)
    run = _build_stream_run(args)
    site.report_calibration(publisher)
    with supervised(run) as queries:
        queries.append(
            crossings.start_live_video(
                pictures, _load_detector(spark, args.model), site, publisher, run
            )
        )


def train_detector(spark: SparkSession, args: Namespace) -> int:
    """Train a boat detector on hand-drawn boxes and print its quality. Ends with status 1 if no boat is drawn."""
    result = run_detector_training(
        *load_tables(spark, args.tables, "video_frames", "frame_labels"), args.output
    )
    replace_table(result.boats, f"{args.output}/held_out_boats")
    print(json.dumps(result.metrics, indent=2))
    return 0 if result.model else 1


def evaluate_detector(spark: SparkSession, args: Namespace) -> None:
    """Show a detector's precision and recall against hand-drawn boxes at each confidence limit."""
    frames, labels = load_tables(spark, args.tables, "video_frames", "frame_labels")
    run_detector_evaluation(
        frames, labels, _load_detector(spark, args.model), args.output
    ).show()


def tracker_traffic(spark: SparkSession, args: Namespace) -> None:
    """Publish the crossings of cameras that track on their own, and recount hourly traffic from the ship log."""
    boxes, ticks = load_tables(spark, args.tables, "track_boxes", "ticks")
    crossings.run_tracker_traffic(
        boxes, ticks, Site.load(spark, args.tables), _build_publisher(args), args.output
    )


def live_crossings(spark: SparkSession, args: Namespace) -> None:
    """Publish enters and exits from a stream of detected frames."""
    frames = parse_frames(_read_message_stream(spark, args, args.frames), "detections")
    site = Site.load(spark, args.tables)
    publisher = _build_publisher(args)
    run = _build_stream_run(args)
    site.report_calibration(publisher)
    with supervised(run) as queries:
        queries.append(crossings.start_live_crossings(frames, site, publisher, run))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        replace_table(result, args.output)
    else:
        result.show(truncate=False)


def _add_folder_options(command: ArgumentParser) -> None:
    command.add_argument("--tables", required=True, help="folder of input tables")
    command.add_argument(
        "--output", required=True, help="folder for everything that the job writes"
    )


def _add_publishing_options(command: ArgumentParser) -> None:
    _add_folder_options(command)
    command.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="use this broker; without it, sent messages go to a table",
    )


def _add_stream_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--checkpoints", required=True, help="folder from which the streams resume"
    )
    command.add_argument(
        "--interval",
        type=float,
        default=StreamRun.interval_seconds,
        help="seconds between batches",
    )
    command.add_argument(
        "--drain",
        action="store_true",
        help="process the input that is there, then stop",
    )


def _add_message_stream_options(command: ArgumentParser) -> None:
    for feed in FEEDS.values():
        command.add_argument(
            f"--{feed.name}", help="log folder, or topics with --kafka"
        )
    command.add_argument("--kafka", metavar="SERVERS", help="read from this broker")
    command.add_argument(
        "--tables", help="folder of input tables, to take the topics from its harbors"
    )
    command.add_argument(
        "--harbor", help="take only the topics of the harbor with this id"
    )
    command.add_argument("--output", required=True, help="folder for the tables")
    _add_stream_options(command)


def build_parser() -> ArgumentParser:
    """One subcommand per job, named and described like its function."""
    parser = ArgumentParser(prog="wakeline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        job=None
    )

    def add(job: Job, settings: dict[str, str] | None = None) -> ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job, settings=settings)
        return command

    command = add(query)
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command `list`"
    )
    command.add_argument("--tables", required=True, help="folder of input tables")
    command.add_argument(
        "--output", help="store the result as this table instead of showing it"
    )

    command = add(batch_analytics)
    command.add_argument(
        "--ship-log", required=True, help="file or folder of JSON lines"
    )
    command.add_argument("--weather-log", help="file or folder of JSON lines")
    command.add_argument("--output", required=True, help="folder for the tables")
    command.add_argument(
        "--no-preview",
        dest="preview",
        action="store_false",
        help="do not show the first rows",
    )

    command = add(streaming_analytics)
    _add_message_stream_options(command)
    command.add_argument(
        "--console", action="store_true", help="also print both streams"
    )

    command = add(weather_watch)
    _add_message_stream_options(command)
    command.add_argument(
        "--model", help="file of a saved suitability tree, to score every reading with"
    )

    command = add(update_tables)
    _add_folder_options(command)
    command.add_argument(
        "--ship-log", required=True, help="log of the lines that follow ship_events"
    )
    command.add_argument(
        "--weather-log",
        required=True,
        help="log of the lines that follow weather_readings",
    )
    command.add_argument(
        "--overlap",
        action="store_true",
        help="the text logs still begin with the archived lines",
    )

    command = add(harbor_topics)
    _add_folder_options(command)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", metavar="SERVERS", help="read from this broker")
    source.add_argument("--messages", help="read this table of sent messages instead")
    command.add_argument("--harbor", help="serve only the harbor with this id")
    _add_stream_options(command)

    command = add(quarantine)
    command.add_argument("feed", choices=FEEDS)
    command.add_argument("log", help="file or folder of JSON lines")
    _add_folder_options(command)

    _add_folder_options(add(export))

    command = add(suitability)
    command.add_argument(
        "--tables",
        required=True,
        help="output folder of the analytics, or folder of input tables",
    )
    command.add_argument(
        "--output",
        help="folder for the results and the model; by default that of --tables",
    )
    command.add_argument(
        "--max-depth", type=int, default=MAX_DEPTH, help="greatest depth of the tree"
    )
    command.add_argument(
        "--test-share",
        type=Decimal,
        default=TEST_FRACTION,
        help="share of the hours that is held out",
    )
    command.add_argument(
        "--seed", type=int, default=SEED, help="seed of the split and the tree"
    )
    command.add_argument(
        "--harbor",
        help="use only this harbor's rows of the tables that harbor-topics keeps",
    )
    command.add_argument(
        "--no-save", dest="save", action="store_false", help="write nothing"
    )

    command = add(weather_ingest)
    _add_publishing_options(command)
    command.add_argument("--harbor", help="poll only the harbor with this id")
    command.add_argument(
        "--recorded",
        action="store_true",
        help="take the answers from the table weather_responses",
    )

    command = add(publish)
    command.add_argument("feed", choices=FEEDS)
    command.add_argument("records", help="file or folder of JSON lines")
    _add_publishing_options(command)

    _add_publishing_options(add(tracker_traffic))

    filming = add(video_crossings, IMAGE_SETTINGS)
    clipping = add(clip_crossings, IMAGE_SETTINGS)
    for command in (add(detection_crossings), filming, clipping):
        _add_publishing_options(command)
        command.add_argument(
            "--segment",
            help="name of the log segment; a rerun under the same name replaces it",
        )

    watching = add(live_video, IMAGE_SETTINGS)
    watching.add_argument(
        "--pictures",
        required=True,
        help="folder to which Parquet files of packed frames are added",
    )
    _add_publishing_options(watching)
    _add_stream_options(watching)

    _add_folder_options(add(train_detector, IMAGE_SETTINGS))
    _add_folder_options(measuring := add(evaluate_detector, IMAGE_SETTINGS))
    filming.add_argument(
        "--model",
        help="saved detector (.json) or ONNX network; by default one is trained here",
    )
    for command in (clipping, watching, measuring):
        command.add_argument(
            "--model",
            help="saved detector (.json) or ONNX network; by default bright patches count",
        )

    command = add(live_crossings)
    command.add_argument(
        "--frames",
        required=True,
        help="folder of JSON frame messages, or topics with --kafka",
    )
    _add_publishing_options(command)
    _add_stream_options(command)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in a session of its own unless one is given, and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.job is None:
        print(
            "".join(
                f"{name:32}{function.__doc__}\n" for name, function in QUERIES.items()
            ),
            end="",
        )
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    return (
        args.job(
            spark or get_session(f"wakeline {args.job.__name__}", args.settings), args
        )
        or 0
    )
