"""Incremental sync of the archive to a replica, such as a public bucket.

Every change to a month creates a new revision, and every publish writes a receipt (a sync
checkpoint) with the revision it sent. Pending months are therefore known as soon as they are
merged, and no other month is listed, read or written.

The receipt also lists the source and target files. While it remains valid, only rows from newer
files are sent. Otherwise (e.g. after a compaction or a failure, or on first use) the month is
compared by row count and then by checksum, and overwritten if it differs.
"""

import hashlib
import json
import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sunledger.jobs.run import Run
from sunledger.operators.compare import compute_month_checksums
from sunledger.schema import KEY, MONTH
from sunledger.session import enable_count_pushdown, limit_split_bytes
from sunledger.sources.archive import Archive, month_of, month_partition
from sunledger.sources.filesystem import append_parquet
from sunledger.sources.journal import new_batch_name
from sunledger.sources.partitioned import SORTED_SPLIT_BYTES

log = logging.getLogger(__name__)

PUBLISHES_SCHEMA = "target string, months_sent array<string>, error string"


class PublishedMonth(NamedTuple):
    """The outcome for a month: ``added``, ``extended``, ``replaced``, ``unchanged`` or ``kept``.

    The pre-publish source and target row counts are set only if the month was compared.
    """

    year: int
    month: int
    action: str
    n_source: int | None = None
    n_before: int | None = None


@dataclass(frozen=True)
class PublishReport:
    """The outcome per month, or the error that stopped the publish."""

    months: list[PublishedMonth]
    error: str | None = None

    @property
    def sent(self) -> list[str]:
        changed = [
            month for month in self.months if month.action not in ("unchanged", "kept")
        ]
        return [month_partition(month.year, month.month) for month in changed]


def publish_archive(
    spark: SparkSession, archive_path: str, target_path: str, verify: bool = False
) -> PublishReport:
    """Sync every month of the archive to the target, keeping months that exist only there.

    Failures are journalled and returned, not raised: the readings are safe in the archive, and
    the next publish catches up. ``verify`` ignores receipts and compares all months by content.
    """
    try:
        source = Archive(spark, archive_path)
        target = Archive(spark, target_path)
        months = _publish(source, target, _Receipts(source, target_path), verify)
        report = PublishReport(sorted(months))
    except Exception as error:
        message, _, _ = str(error).partition("\n\tat ")
        report = PublishReport([], f"{type(error).__name__}: {message}")
        log.warning("Publishing to %s failed: %s", target_path, report.error)
    entry = {"target": target_path, "months_sent": report.sent, "error": report.error}
    Run(spark, archive_path, new_batch_name()).note(
        "publishes", entry, PUBLISHES_SCHEMA
    )
    return report


def owed_months(spark: SparkSession, archive_path: str, target_path: str) -> list[str]:
    """Return the months with unpublished changes. The target need not be reachable."""
    source = Archive(spark, archive_path)
    source.recover()
    receipts = _Receipts(source, target_path)
    return [
        m
        for m in source.partitions()
        if receipts.revisions(m)[:1] != [source.revision(m)]
    ]


def publish_if_owed(
    spark: SparkSession, archive_path: str, target_path: str | None
) -> PublishReport | None:
    """Publish if a target is configured and any month has unpublished changes."""
    if target_path and owed_months(spark, archive_path, target_path):
        return publish_archive(spark, archive_path, target_path)
    return None


def _publish(
    source: Archive, target: Archive, receipts: "_Receipts", verify: bool
) -> list[PublishedMonth]:
    source.recover()
    # Fail fast on an unreachable target so that it is not mistaken for an empty one.
    target.fs.make_folder(target.path)
    target.recover()
    revisions = {month: source.revision(month) for month in source.partitions()}
    target_months = set(target.partitions())
    synced_months = {
        month
        for month in target_months & revisions.keys()
        if not verify
        and receipts.revisions(month) == [revisions[month], target.revision(month)]
    }
    # List the source files only once, so that each receipt records exactly what was sent.
    source_files = {
        month: source.files(month) for month in revisions.keys() - synced_months
    }
    unsent_files = {
        month: (
            receipts.unsent(month, names, target) if month in target_months else names
        )
        for month, names in source_files.items()
    }
    files_to_append = (
        {}
        if verify
        else {m: names for m, names in unsent_files.items() if names is not None}
    )
    months_to_compare = (
        source_files.keys() | target_months
        if verify
        else source_files.keys() - files_to_append.keys()
    )

    for month in source_files:
        receipts.reopen(month)
    outcomes = [
        PublishedMonth(*month_of(month), "unchanged") for month in synced_months
    ]
    for month, names in files_to_append.items():
        action = "extended" if month in target_months else "added"
        outcomes.append(
            PublishedMonth(*month_of(month), action if names else "unchanged")
        )
    if any(files_to_append.values()):
        # An interrupted append gets no receipt, so the next publish compares those months.
        rows = source.read_files(files_to_append).sortWithinPartitions(*MONTH, *KEY)
        with limit_split_bytes(source.spark, SORTED_SPLIT_BYTES):
            append_parquet(rows, target.path, MONTH)
    if months_to_compare:
        outcomes += _replace_changed_months(
            source, target, {m: source_files.get(m, []) for m in months_to_compare}
        )
    for month, names in source_files.items():
        receipts.issue(month, revisions[month], names, target)
    return outcomes


def _replace_changed_months(
    source: Archive, target: Archive, files: dict[str, list[str]]
) -> list[PublishedMonth]:
    with enable_count_pushdown(source.spark):
        source_counts, target_counts = map(
            _count_rows_by_month, (source.read_files(files), target.read(files))
        )
    # Only months with matching row counts need a full scan to compare checksums.
    same_count_months = [
        month_partition(*month)
        for month, _ in source_counts.items() & target_counts.items()
    ]
    source_checksums, target_checksums = (
        set(compute_month_checksums(df).collect())
        for df in (
            source.read_files({m: files[m] for m in same_count_months}),
            target.read(same_count_months),
        )
    )
    unchanged_months = {
        (row.year, row.month) for row in source_checksums & target_checksums
    }
    outcomes = []
    for month in source_counts.keys() | target_counts.keys():
        n_source = source_counts.get(month, 0)
        n_target = target_counts.get(month, 0)
        if n_source and n_target:
            action = "unchanged" if month in unchanged_months else "replaced"
        else:
            action = "added" if n_source else "kept"
        outcomes.append(PublishedMonth(*month, action, n_source, n_target))
    if changed_months := PublishReport(outcomes).sent:
        target.reload(
            source.read_files({month: files[month] for month in changed_months})
        )
    return outcomes


def _count_rows_by_month(readings: DataFrame) -> dict[tuple[int, int], int]:
    """Return the row count of each non-empty month. A Parquet footer may report zero rows."""
    counts = readings.groupBy(*MONTH).count().collect()
    return {(year, month): n_rows for year, month, n_rows in counts if n_rows}


class _Receipts:
    """Per-month checkpoints of the source and target state when they were last in sync."""

    def __init__(self, source: Archive, target_path: str):
        target_id = hashlib.sha256(target_path.rstrip("/").encode()).hexdigest()[:16]
        self._fs = source.fs
        self._folder = f"{source.path}/_journal/receipts/{target_id}"

    def revisions(self, month: str) -> list[str]:
        """Return the source and target revisions, or an empty list if there is no receipt."""
        return (
            self._fs.read_text_if_any(f"{self._folder}/{month}.revisions") or ""
        ).split()

    def unsent(self, month: str, files: list[str], target: Archive) -> list[str] | None:
        """Return the source ``files`` not in the receipt, or None if it is missing or invalid."""
        try:
            receipt = json.loads(
                self._fs.read_text_if_any(f"{self._folder}/{month}.json") or ""
            )
        except json.JSONDecodeError:
            return None
        sent_files = set(receipt["source"])
        current_files = set(files)
        is_valid = sent_files <= current_files and receipt["target"] == target.files(
            month
        )
        return sorted(current_files - sent_files) if is_valid else None

    def reopen(self, month: str) -> None:
        """Mark a month as pending until its next receipt, so an interrupted publish is retried."""
        self._fs.write_text(f"{self._folder}/{month}.revisions", "", overwrite=True)

    def issue(
        self, month: str, revision: str, files: list[str], target: Archive
    ) -> None:
        receipt = {"source": files, "target": target.files(month)}
        self._fs.write_text(
            f"{self._folder}/{month}.json", json.dumps(receipt), overwrite=True
        )
        revisions = f"{revision} {target.revision(month)}"
        self._fs.write_text(
            f"{self._folder}/{month}.revisions", revisions, overwrite=True
        )
