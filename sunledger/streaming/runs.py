"""Streaming jobs that maintain a live runs table and alerts from collector check-ins."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.times import (
    MINUTE,
    SECOND,
    elapsed_micros,
    floor_time,
    from_micros,
    timestamp_literal,
    add_micros,
    to_micros,
    utc_date,
)
from sunledger.jobs.run import Run
from sunledger.monitoring.runs import (
    DEFAULT_POLICY,
    RUN_KEY,
    SLOT_KEY,
    RunPolicy,
    checkins_as_runs,
    combine_runs,
    decided,
    label_slots,
    track_incidents,
)
from sunledger.operators.joins import join_summary
from sunledger.schema import CHECKINS
from sunledger.scratch import materialise, scratch_scope
from sunledger.sources.live import LiveTable
from sunledger.sources.partitioned import PartitionedTable
from sunledger.streaming.runner import read_parquet_stream, start_foreach_batch


def runs_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table with one row per run, partitioned by the date of its first check-in.

    A missing start or end is null.
    """
    schema = """
        gateway_id bigint, check_in_id bigint, started_at timestamp, finished_at timestamp,
        status string, run_seconds double, first_seen timestamp, run_date date
    """
    return LiveTable(spark, path, schema, RUN_KEY, ["run_date"])


def _id_ranges_table(runs: PartitionedTable) -> PartitionedTable:
    """Return the min/max index of check-in ids per gateway and date (one row per 1,440 runs)."""
    schema = "gateway_id bigint, lowest bigint, highest bigint, run_date date"
    path = f"{runs.path}/_state/id_ranges"
    return LiveTable(runs.spark, path, schema, ["gateway_id", "run_date"], ["run_date"])


def _upsert_checkins(table: PartitionedTable, checkins: DataFrame) -> None:
    """Upsert check-ins into the runs table, matching stored runs of any age.

    Only partitions whose id range contains an incoming id are read. This pruning is correct for
    any ids, and leaves only the current date when a gateway's ids increase over time.
    """
    id_ranges = _id_ranges_table(table)
    table.recover()
    id_ranges.recover()
    incoming_runs = materialise(combine_runs(checkins_as_runs(checkins)))
    id_col = F.col("check_in_id")
    incoming_ranges = incoming_runs.groupBy("gateway_id").agg(
        F.min(id_col).alias("first"), F.max(id_col).alias("last")
    )
    is_overlapping = (F.col("lowest") <= F.col("last")) & (
        F.col("highest") >= F.col("first")
    )
    candidate_ranges = (
        id_ranges.read().join(incoming_ranges, "gateway_id").filter(is_overlapping)
    )
    in_range = id_col.between(F.col("lowest"), F.col("highest"))
    partitions = table.partitions_of(
        candidate_ranges.join(incoming_runs, "gateway_id").filter(in_range)
    )
    stored_runs = materialise(
        table.read(partitions).join(incoming_runs, RUN_KEY, "left_semi")
    )
    runs = combine_runs(
        incoming_runs.unionByName(stored_runs.select(*incoming_runs.columns))
    ).withColumns(
        {
            "run_seconds": elapsed_micros("started_at", "finished_at") / SECOND,
            "run_date": utc_date("first_seen"),
        }
    )
    runs = materialise(runs)

    # Widen the id ranges before writing the runs, so that they always cover every stored run.
    run_ranges = runs.select(
        "gateway_id", id_col.alias("lowest"), id_col.alias("highest"), "run_date"
    )
    id_ranges.replace(
        run_ranges.unionByName(id_ranges.read(id_ranges.partitions_of(runs)))
        .groupBy(*id_ranges.key)
        .agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    )
    table.exchange(stored_runs, runs)


def start_checkin_pairs(
    spark: SparkSession,
    checkins_path: str,
    table_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Pair the start and end check-ins of each run, regardless of arrival order or delay."""

    def process_batch(checkins: DataFrame, run: Run) -> None:
        _upsert_checkins(runs_table(run.spark, table_path), checkins)

    stream = read_parquet_stream(spark, checkins_path, CHECKINS)
    return start_foreach_batch(
        stream, process_batch, table_path, checkpoint_path, every
    )


class RunAlerts:
    """A table of ``opened`` and ``resolved`` alerts, and the state to update it incrementally.

    The state consists of the runs seen so far and each gateway's last few finalised slots, which
    record both its current streak and whether its alert is open.
    """

    def __init__(
        self, spark: SparkSession, path: str, policy: RunPolicy = DEFAULT_POLICY
    ):
        def make_slot_table(table_path: str, columns_ddl: str) -> PartitionedTable:
            schema = f"gateway_id bigint, slot timestamp, {columns_ddl}, slot_date date"
            return LiveTable(spark, table_path, schema, SLOT_KEY, ["slot_date"])

        self.policy = policy
        self._alerts = make_slot_table(path, "alert string")
        self._recent = make_slot_table(
            f"{path}/_state/recent_slots", "failed boolean, is_open boolean"
        )
        self._runs = runs_table(spark, f"{path}/_state/runs")

    def read(self) -> DataFrame:
        """Return all alerts, each with the slot that triggered it."""
        return self._alerts.read().drop("slot_date")

    def record(self, checkins: DataFrame) -> None:
        """Upsert check-ins into the run state without evaluating alerts."""
        _upsert_checkins(self._runs, checkins)

    def advance(self, now: datetime, skip_pending: bool = False) -> None:
        """Finalise the slots whose outcome is known at ``now``, including for inactive gateways.

        Processing stops at each gateway's first pending slot, which may still break or extend a
        streak. ``skip_pending`` skips such slots permanently, e.g. for a final evaluation at ``now``.
        """
        self._recent.recover()
        with scratch_scope(self._alerts.spark):
            recent_slots = self._recent.read()
            slots = self._unsettled_slots(recent_slots, now)
            if not skip_pending:
                slots = _filter_before_first_pending(materialise(slots))
            finalised_slots = decided(slots).select(*SLOT_KEY, "failed")
            finalised_slots = finalised_slots.unionByName(
                recent_slots, allowMissingColumns=True
            )

            gateway_window = Window.partitionBy("gateway_id").orderBy("slot")
            slot_states = track_incidents(finalised_slots, self.policy).withColumns(
                {
                    "slot_date": utc_date("slot"),
                    "carried": F.lead("slot", self.policy.longest_streak)
                    .over(gateway_window)
                    .isNull(),
                }
            )
            slot_states = materialise(
                slot_states.filter(F.col("carried") | F.col("alert").isNotNull())
            )
            # Update the state last, so that a replay before that point produces the same alerts.
            self._alerts.insert_new(slot_states.dropna(subset="alert"))
            self._recent.replace(
                slot_states.filter("carried"), self._recent.partitions()
            )

    def _unsettled_slots(self, recent_slots: DataFrame, now: datetime) -> DataFrame:
        resume_times = recent_slots.groupBy("gateway_id").agg(
            add_micros(F.max("slot"), MINUTE).alias("resume_at")
        )
        min_slot_micros = recent_slots.agg(F.unix_micros(F.min("slot"))).first()[0]
        if min_slot_micros is None:
            runs = self._runs.read()
        else:
            # A gateway can only lack state if its first run was still pending at the last evaluation.
            cutoff = from_micros(
                min_slot_micros - (self.policy.max_runtime_minutes + 1) * MINUTE
            )
            partitions = [
                partition
                for partition in self._runs.partitions()
                if partition >= f"run_date={cutoff.date()}"
            ]
            runs = self._runs.read(partitions).filter(
                F.col("first_seen") >= timestamp_literal(cutoff)
            )
        is_finished = F.col("finished_at") <= timestamp_literal(now)
        runs = runs.filter(F.col("first_seen") <= timestamp_literal(now)).withColumns(
            {
                name: F.when(is_finished, F.col(name))
                for name in ("finished_at", "status")
            }
        )
        first_runs = runs.groupBy("gateway_id").agg(
            F.min("first_seen").alias("first_seen")
        )
        first_slots = resume_times.join(first_runs, "gateway_id", "full").select(
            "gateway_id",
            F.coalesce("resume_at", floor_time("first_seen", MINUTE)).alias(
                "first_slot"
            ),
        )
        return label_slots(first_slots, runs, now, self.policy)


def _filter_before_first_pending(slots: DataFrame) -> DataFrame:
    pending_slots = slots.filter(F.col("status") == "pending")
    first_pending = pending_slots.groupBy("gateway_id").agg(
        F.min("slot").alias("first_pending")
    )
    is_before_pending = F.coalesce(F.col("slot") < F.col("first_pending"), F.lit(True))
    return join_summary(slots, first_pending, ["gateway_id"], "left").filter(
        is_before_pending
    )


def start_run_alerts(
    spark: SparkSession,
    checkins_path: str,
    table_path: str,
    checkpoint_path: str,
    every: str | None = None,
    until: datetime | None = None,
    policy: RunPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Open and resolve alerts from check-ins that arrive in event-time order.

    The evaluation time is the latest check-in across all gateways, so a collector that stops
    reporting is detected. It is capped at the wall-clock time, or at ``until`` if given;
    check-ins after ``until`` are ignored.
    """

    def process_batch(checkins: DataFrame, run: Run) -> None:
        max_checkin_micros = checkins.agg(F.unix_micros(F.max("checked_at"))).first()[0]
        if max_checkin_micros is None:
            return
        alerts = RunAlerts(run.spark, table_path, policy)
        alerts.record(
            checkins.filter(F.col("checked_at") <= timestamp_literal(until))
            if until
            else checkins
        )
        # Stop one microsecond early: the next batch may have more check-ins with the same timestamp.
        alerts.advance(
            from_micros(
                min(max_checkin_micros - 1, to_micros(until or datetime.now(UTC)))
            )
        )

    stream = read_parquet_stream(spark, checkins_path, CHECKINS)
    return start_foreach_batch(
        stream, process_batch, table_path, checkpoint_path, every
    )
