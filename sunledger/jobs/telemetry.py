"""Check-ins and metrics for flush runs, used by the health reports to monitor the flush job."""

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from sunledger.functions.times import timestamp_literal, to_micros, utc_date
from sunledger.schema import CHECKINS, RUN_METRICS, extend_schema
from sunledger.sources.partitioned import PartitionedTable


class Telemetry:
    """A folder with the ``run_checkins`` and ``run_metrics`` tables, in the snapshot layout.

    A run is the flush of one gateway at one ``as_of`` time. Recording a run is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        def build_table(
            name: str, schema: StructType, *key_cols: str
        ) -> PartitionedTable:
            table_schema = extend_schema(schema, sent_on=DateType())
            return PartitionedTable(
                spark,
                f"{path}/{name}.parquet",
                table_schema,
                list(key_cols),
                ["sent_on"],
            )

        self._checkins = build_table(
            "run_checkins", CHECKINS, "gateway_id", "check_in_id", "status"
        )
        self._metrics = build_table(
            "run_metrics", RUN_METRICS, "gateway_id", "sent_at", "metric_name"
        )

    def checkins(self) -> DataFrame:
        return self._checkins.read().drop("sent_on")

    def metrics(self) -> DataFrame:
        return self._metrics.read().drop("sent_on")

    @contextmanager
    def runs(self, backlog: DataFrame, as_of: datetime) -> Iterator[Callable]:
        """Start a run for each gateway in ``backlog`` and mark them all failed if the block raises.

        Yields a callback that takes the flush outcomes and whether the archive was empty before
        the flush. If the process crashes, its runs remain in progress.
        """
        start_time = time.monotonic()

        def check_in(
            gateways: DataFrame, status: Column, checked_at: datetime | None = None
        ) -> None:
            # IDs increase over time per gateway, which enables data skipping on older days.
            run_id = F.shiftright(F.xxhash64("gateway_id"), 1) + to_micros(as_of)
            checked_at = checked_at or as_of + timedelta(
                seconds=time.monotonic() - start_time
            )
            self._checkins.insert_new(
                gateways.select(
                    run_id.alias("check_in_id"),
                    "gateway_id",
                    timestamp_literal(checked_at).alias("checked_at"),
                    status.alias("status"),
                    utc_date(timestamp_literal(as_of)).alias("sent_on"),
                )
            )

        def record_outcomes(outcomes: DataFrame, archive_was_empty: bool) -> None:
            counts = {
                "dataframe.n_rows_loaded_from_json": F.col("n_readings"),
                "dataframe.n_rows_appended_after_de_dupe": F.col("n_new"),
                "dataframe.n_rows_after_merging": F.col("n_archived") + F.col("n_new"),
            }
            if not archive_was_empty:
                counts["dataframe.n_rows_loaded_from_parquet_archive"] = F.col(
                    "n_archived"
                )
            self._measure(outcomes, as_of, counts, "rows")
            has_failed = F.col("outcome").isin("failed", "clock_error")
            check_in(outcomes, F.when(has_failed, "error").otherwise("ok"))

        check_in(backlog, F.lit("in_progress"), as_of)
        try:
            self._measure(
                backlog, as_of, {"live_buffer.age": F.col("age_seconds")}, "seconds"
            )
            yield record_outcomes
        except Exception:
            check_in(backlog, F.lit("error"))
            raise

    def _measure(
        self,
        gateways: DataFrame,
        as_of: datetime,
        metrics: Mapping[str, Column],
        unit: str,
    ) -> None:
        """Write the non-null metric values for each gateway."""
        metric_map = F.map_from_arrays(F.lit(list(metrics)), F.array(*metrics.values()))
        metric_rows = gateways.select(
            "gateway_id",
            timestamp_literal(as_of).alias("sent_at"),
            F.explode(metric_map).alias("metric_name", "metric_value"),
            F.lit(unit).alias("unit"),
            utc_date(timestamp_literal(as_of)).alias("sent_on"),
        )
        self._metrics.insert_new(metric_rows.dropna(subset="metric_value"))
