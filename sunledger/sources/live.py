"""Derived tables that a streaming query rewrites on each micro-batch."""

from collections import defaultdict

from sunledger.sources.partitioned import ACTIONS, PartitionedTable

# Names of the files written by this process, keyed by partition path.
_files_written_by_process: defaultdict[str, set[str]] = defaultdict(set)


class LiveTable(PartitionedTable):
    """A partitioned table that does not retain every overwritten version of a partition.

    When a partition is replaced, files written by the current process are deleted. Other files,
    such as those written before a restart, are moved to ``_history`` as in any other table.
    """

    def _apply(self, staged: str, change: str) -> None:
        for action in ACTIONS:
            for partition in self._partitions_in(f"{staged}/{action}"):
                file_names = self.fs.children(f"{staged}/{action}/{partition}")
                _files_written_by_process[f"{self.path}/{partition}"].update(file_names)
        super()._apply(staged, change)

    def _set_aside(self, partition: str, history_path: str) -> None:
        partition_path = f"{self.path}/{partition}"
        for name in _files_written_by_process[partition_path].intersection(
            self.files(partition)
        ):
            self.fs.remove(f"{partition_path}/{name}")
            _files_written_by_process[partition_path].remove(name)
        super()._set_aside(partition, history_path)
