"""Command-line interface with one subcommand per job and stream, plus ``report`` to run a plan."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sunledger.jobs import (
    adoption,
    daily_energy,
    flush,
    ingest,
    landing,
    maintenance,
    merge,
    publish,
    recovery,
)
from sunledger.plans import catalogue
from sunledger.session import build_session
from sunledger.sources.filesystem import write_parquet
from sunledger.streaming import files, polls, readings, runs

log = logging.getLogger(__name__)


def report(
    spark: SparkSession,
    name: str,
    data_dir: str,
    as_of: datetime,
    since: datetime | None = None,
    cutoff: datetime | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Run a named plan on a snapshot of a fleet's tables.

    ``since`` defaults to two days before ``as_of``. ``cutoff``, which separates a model's training
    and scoring periods, defaults to three days before ``as_of``.
    """
    plan = catalogue.discover_plans()[name]
    plan_params = inspect.signature(plan).parameters.keys()
    overrides = {"since": since, "cutoff": cutoff, "model_path": model_path}
    overrides = {
        option: value for option, value in overrides.items() if value is not None
    }
    if unsupported := sorted(overrides.keys() - plan_params):
        raise ValueError(f"{name} takes no {' or '.join(unsupported)}")
    defaults = {
        "as_of": as_of,
        "since": as_of - timedelta(2),
        "cutoff": as_of - timedelta(3),
    }
    options = {
        option: value
        for option, value in (defaults | overrides).items()
        if option in plan_params
    }
    return plan(spark, data_dir, **options)


COMMANDS: dict[str, Callable] = {
    "flush": flush.flush_live_buffers,
    "recover": recovery.recover_stranded_batches,
    "unblock": recovery.unblock_failed_gateways,
    "drain": landing.drain_buffers,
    "land": landing.land_raw_polls,
    "retire": landing.retire_archived_polls,
    "normalise": ingest.normalise_poll_files,
    "ingest": ingest.ingest_polls,
    "rebuild": ingest.rebuild_archive,
    "replay": ingest.replay_after_schema_change,
    "merge": merge.merge_into_archive,
    "adopt": adoption.adopt_archive,
    "assign-origins": adoption.assign_reading_origins,
    "publish": publish.publish_archive,
    "compact": maintenance.compact_archive,
    "restore": maintenance.restore_from_bucket,
    "repair": maintenance.repair_clock_faults,
    "build-daily": daily_energy.build_daily_energy,
    "refresh-daily": daily_energy.refresh_daily_energy,
    "stream-files": files.start_consuming,
    "stream-ingest-files": files.start_file_ingest,
    "stream-ingest": polls.start_ingest,
    "stream-latest": polls.start_latest_readings,
    "stream-bad-payloads": polls.start_bad_payload_rate,
    "stream-merge": readings.start_merging,
    "stream-site-energy": readings.start_site_energy,
    "stream-sessions": readings.start_production_sessions,
    "stream-runs": runs.start_checkin_pairs,
    "stream-alerts": runs.start_run_alerts,
    "report": report,
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_month(text: str) -> tuple[int, int]:
    first_day = datetime.strptime(text, "%Y-%m")
    return first_day.year, first_day.month


def _parse_renames(text: str) -> dict[str, str]:
    return dict(pair.split("=") for pair in text.split(","))


# Maps each parameter of the functions in COMMANDS to its CLI flag and argparse settings.
_OPTIONS = {
    "name": (
        "name",
        {"choices": sorted(catalogue.discover_plans()), "metavar": "NAME"},
    ),
    "data_dir": ("--data", {"help": "folder with the snapshot's tables"}),
    "path": ("--folder", {"help": "folder with poll files, at any depth"}),
    "buffer_path": ("--buffers", {"help": "root of the buffer folders"}),
    "polls_path": ("--polls", {"help": "table of landed polls"}),
    "staged_path": ("--staged", {"help": "folder in which staged readings arrive"}),
    "checkins_path": ("--checkins", {"help": "folder in which check-ins arrive"}),
    "staged": ("--staged", {"help": "Parquet table of staged readings"}),
    "gateways": ("--gateways", {"help": "Parquet table of gateway settings"}),
    "readings": ("--readings", {"help": "Parquet table of readings without an origin"}),
    "known": (
        "--known",
        {"help": "Parquet table of readings with their gateway and site"},
    ),
    "telemetry_path": (
        "--telemetry",
        {"help": "folder for the runs' check-ins and metrics"},
    ),
    "model_path": (
        "--model",
        {"help": "folder of a saved model, or in which to save one"},
    ),
    "archive_path": ("--archive", {"help": "the monthly archive"}),
    "target_path": ("--target", {"help": "the published copy of the archive"}),
    "daily_path": ("--daily", {"help": "table of daily energy"}),
    "table_path": ("--table", {"help": "table to write or keep current"}),
    "ledger_path": ("--ledger", {"help": "table of consumed files"}),
    "quarantine_path": ("--quarantine", {"help": "table for rejects"}),
    "checkpoint_path": (
        "--checkpoint",
        {"help": "where the stream saves its progress"},
    ),
    "every": ("--every", {"help": "such as '15 minutes'; without it, drain and stop"}),
    "as_of": (
        "--as-of",
        {
            "type": _parse_timestamp,
            "default": "now",
            "help": "ISO time, UTC by default",
        },
    ),
    "since": (
        "--since",
        {"type": _parse_timestamp, "help": "ISO time from which to read"},
    ),
    "cutoff": (
        "--cutoff",
        {"type": _parse_timestamp, "help": "ISO time at which training ends"},
    ),
    "months": (
        "--month",
        {"type": _parse_month, "action": "append", "metavar": "YYYY-MM"},
    ),
    "alternatives": ("--renamed", {"type": _parse_renames, "metavar": "OLD=NEW,..."}),
    "flush_minutes": (
        "--flush-minutes",
        {"type": int, "help": "default flush interval"},
    ),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail instead of quarantining"},
    ),
    "verify": (
        "--verify",
        {"action": "store_true", "help": "compare every month by content"},
    ),
    "retire": (
        "--retire",
        {"action": "store_true", "help": "set consumed files aside"},
    ),
}
_TABLE_OPTIONS = ("staged", "gateways", "readings", "known")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sunledger")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--output", help="new folder for the resulting table, if there is one"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTIONS:
                flag, settings = _OPTIONS[parameter.name]
                if flag.startswith("--"):
                    required = (
                        parameter.default is parameter.empty
                        and "default" not in settings
                    )
                    settings = {
                        "dest": parameter.name,
                        "required": required,
                        **settings,
                    }
                subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a single command. Spark configuration is passed through ``spark-submit`` as usual."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sunledger").setLevel(logging.INFO)
    spark = spark or build_session(f"sunledger {command}")

    job = COMMANDS[command]
    options |= {
        n: spark.read.parquet(options[n]) for n in _TABLE_OPTIONS if n in options
    }
    if "spark" in inspect.signature(job).parameters:
        options["spark"] = spark
    _output_result(job(**options), output_path)


def _output_result(result: object, output_path: str | None) -> None:
    match result:
        case StreamingQuery():
            result.awaitTermination()
        case DataFrame() if output_path:
            write_parquet(result, output_path)
        case DataFrame():
            result.show(truncate=False)
        case ingest.NormalisationResult(readings=df) | flush.FlushReport(gateways=df):
            _output_result(df, output_path)
        case publish.PublishReport(error=str(error)):
            raise SystemExit(error)
        case _ if result is not None:
            log.info("%s", result)
