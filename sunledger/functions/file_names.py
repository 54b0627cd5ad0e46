"""Column expressions for parsing buffer folder names and poll file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collectors write to ``incoming``, then seal it for flushing by renaming it to
# ``processing_<epoch seconds>``.
INCOMING = "incoming"
SEALED_PREFIX = "processing_"


def _extract_timestamp(text: Column, pattern: str) -> Column:
    return F.timestamp_seconds(F.regexp_extract(text, pattern, 1).try_cast("long"))


def is_poll_file(file_name: Column) -> Column:
    """Check whether a file name ends in ``.json`` or ``.json.gz`` (case-sensitive)."""
    return file_name.endswith(".json") | file_name.endswith(".json.gz")


def poll_time_from_name(file_name: Column) -> Column:
    """Parse the poll timestamp from a ``[<prefix>_]<epoch seconds>.json[.gz]`` file name."""
    return _extract_timestamp(file_name, r"(?:\A|_)([0-9]{9,10})\.json(?:\.gz)?\z")


def name_stem(file_name: Column) -> Column:
    """Mask the last four digits of a poll file name. At most 10,000 names share a stem."""
    return F.regexp_replace(file_name, r"[0-9]{4}(?=\.json(\.gz)?\z)", "/")


def sealed_at(folder_name: Column) -> Column:
    """Parse the seal timestamp from a folder name, or return null if the name does not match."""
    return _extract_timestamp(folder_name, rf"\A{SEALED_PREFIX}([0-9]{{9,10}})\z")
