"""Write web pages as WARC files and read WARC files in parallel splits.

A task that starts in the middle of a file cannot distinguish a real record from one embedded in a
payload, so reading takes three steps:

1. Scan each split for candidate offsets at which a record parses, along with the next offset.
2. Use pointer jumping from offset 0 to find the candidates on the file's actual record chain.
3. Read each split starting from its first confirmed record boundary.
"""

import base64
import io
import itertools
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import file_sets, warc_records
from sunledger.llm.batches import SLICE_BYTES, Batches, map_batches, split_batches
from sunledger.llm.warc_records import InvalidRecordError, read_record
from sunledger.operators.joins import join_summary
from sunledger.scratch import materialise, scratch_scope
from sunledger.sources.filesystem import FileSystem

RECORDS_SCHEMA = (
    "path string, offset long, record_type string, page_id long, url string, refers_to long,"
    " payload binary, payload_bytes long, payload_digest string, fields map<string,string>,"
    " damage string"
)
_CANDIDATES_SCHEMA = "path string, offset long, successor long, exit long"
_FILES_SCHEMA = "file_name string, file_bytes long, n_records long"

# Standard WARC profile for a revisit record whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages_df: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    max_file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row and return one row per output file.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response record and the others as revisit records. Rows that tie
    for that id, and rows with a null id, are all responses. Null html becomes an empty payload,
    and a null url or id is omitted from the header. Payloads are never truncated. Other columns
    are ignored, and empty input produces no WARC files.
    """
    spark = pages_df.sparkSession
    folder = FileSystem(spark, folder).qualified(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_df = pages_df.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    originals_df = (
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter(F.col("original") < F.col("last"))
        .drop("last")
    )
    refers_to = F.when(F.col("page_id") > F.col("original"), F.col("original"))
    write_partition = partial(_write_files, folder, date, gzip_level, max_file_bytes)
    with scratch_scope(spark):
        records_df = join_summary(hashed_df, originals_df, ["sha1"], "left").withColumn(
            "refers_to", refers_to
        )
        return file_sets.commit_files(
            map_batches(records_df, write_partition, _FILES_SCHEMA), folder
        )


def read_warc(
    spark: SparkSession, folder: str, *, split_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files, one :data:`RECORDS_SCHEMA` row per record.

    A revisit record has a null ``payload``; its ``payload_bytes`` and ``payload_digest`` describe
    the payload it refers to. Nothing after an unparseable record in a file is trusted. An
    unparseable record or a payload digest mismatch raises an error if ``strict`` is true, and
    otherwise produces a row with the reason in ``damage``. Empty files produce no rows.
    """
    with scratch_scope(spark) as keep:
        files_df = _list_files(spark, folder).filter(F.col("file_bytes") > 0)
        n_splits = F.ceil(F.col("file_bytes") / split_bytes)
        max_splits, total_bytes = files_df.agg(
            F.max(n_splits), F.sum("file_bytes")
        ).first()
        n_partitions = 1 + (total_bytes or 0) // max(split_bytes, 1 << 20)
        split_starts = F.sequence(
            F.lit(0).cast("long"), F.col("file_bytes") - 1, F.lit(split_bytes)
        )
        splits_df = files_df.select(
            "path", F.explode(split_starts).alias("offset")
        ).repartition(n_partitions)
        candidates_df = materialise(
            map_batches(splits_df, partial(_scan, split_bytes), _CANDIDATES_SCHEMA)
        )
        origins_df = files_df.select("path", F.lit(0).cast("long").alias("offset"))
        entry_offsets_df = keep(
            _find_reachable_offsets(origins_df, candidates_df, max_splits or 1)
        )
    return map_batches(
        entry_offsets_df.repartition(n_partitions),
        partial(_read_warc_splits, split_bytes, strict),
        RECORDS_SCHEMA,
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    if file_sets.has_manifest(spark, folder):
        return file_sets.read_manifest(spark, folder)
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files_df.select("path", F.col("length").alias("file_bytes"))


def _find_reachable_offsets(
    origins: DataFrame, candidates_df: DataFrame, max_splits: int
) -> DataFrame:
    """Return the first offset in each split that is reachable from ``origins``.

    Each pointer-jumping iteration marks the targets of the offsets reached so far and then doubles
    every pointer's jump distance, so a file with n splits needs log2(n) iterations.
    """
    join_keys = ["path", "offset"]
    pointers_df = candidates_df.select(*join_keys, F.col("exit").alias("jump"))
    targets_df = (
        pointers_df.select("path", F.col("jump").alias("offset")).dropna().distinct()
    )
    state_df = targets_df.unionByName(origins).join(pointers_df, join_keys, "left")
    state_df = state_df.withColumn("reached", F.col("offset") == 0)
    for _ in range((max_splits - 1).bit_length()):
        state_df = materialise(state_df)
        reached_targets_df = state_df.filter("reached").select(
            "path", F.col("jump").alias("offset"), F.lit(True).alias("landed")
        )
        next_jumps_df = state_df.select(
            "path", F.col("offset").alias("jump"), F.col("jump").alias("onward")
        )
        state_df = (
            state_df.join(reached_targets_df, join_keys, "left")
            .join(next_jumps_df, ["path", "jump"], "left")
            .select(
                *join_keys,
                F.col("onward").alias("jump"),
                F.coalesce("landed", "reached").alias("reached"),
            )
        )
    return state_df.filter("reached").select(*join_keys)


def _open_splits(
    batches: Batches, split_bytes: int
) -> Iterator[tuple[str, BinaryIO, range, int]]:
    """Yield the path, open file, remaining split range and file size per ``(path, offset)``."""
    for batch in batches:
        for path, offset in zip(batch["path"].to_pylist(), batch["offset"].to_pylist()):
            with file_sets.open_file(path) as raw:
                size = raw.size()
                end = min(size, (offset // split_bytes + 1) * split_bytes)
                yield path, io.BufferedReader(raw, 1 << 16), range(offset, end), size


def _scan(split_bytes: int, batches: Batches) -> Iterator[Sequence]:
    """Yield each split's candidate records. ``exit`` is a chain's first offset in a later split."""
    for path, file, split, size in _open_splits(batches, split_bytes):
        gzipped = path.endswith(".gz")
        magic = warc_records.GZIP_MAGIC if gzipped else warc_records.PLAIN_MAGIC
        file.seek(split.start)
        content = file.read(len(split) + len(magic) - 1)
        successors = {}
        match_index = -1
        while (match_index := content.find(magic, match_index + 1)) >= 0:
            offset = split.start + match_index
            try:
                successors[offset] = read_record(
                    file, offset, gzipped, with_block=False
                ).successor
            except InvalidRecordError:
                continue
        exits = {}
        for offset, successor in reversed(successors.items()):
            exits[offset] = (
                successor if split.stop <= successor < size else exits.get(successor)
            )
        offsets = list(successors)
        yield [path] * len(offsets), offsets, list(successors.values()), [
            exits[o] for o in offsets
        ]


def _read_warc_splits(
    split_bytes: int, strict: bool, batches: Batches
) -> Iterator[Sequence]:
    for path, file, split, _ in _open_splits(batches, split_bytes):
        rows, n_bytes, offset = [], 0, split.start
        while offset < split.stop:
            try:
                fields, block, successor = read_record(
                    file, offset, path.endswith(".gz")
                )
                *values, error_message = _extract_record_columns(fields, block)
            except InvalidRecordError as error:
                values, error_message, block, successor = (
                    [None] * 8,
                    str(error),
                    b"",
                    split.stop,
                )
            if strict and error_message:
                raise ValueError(f"{path} is damaged at byte {offset}: {error_message}")
            rows.append((path, offset, *values, error_message))
            n_bytes, offset = n_bytes + len(block), successor
            if n_bytes >= SLICE_BYTES or offset >= split.stop:
                yield list(zip(*rows))
                rows, n_bytes = [], 0


def _extract_record_columns(fields: dict[str, str], block: bytes) -> tuple:
    """Return a record's :data:`RECORDS_SCHEMA` values from ``record_type`` onwards."""
    record_type = fields.get("warc-type")
    error_message = None
    is_http = fields.get("content-type", "").startswith("application/http")
    length, payload = (
        warc_records.split_http_message(block) if is_http else (None, block)
    )
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    if record_type == "revisit":
        payload, digest = None, declared_digest
    else:
        length = len(payload)
        digest = warc_records.sha1_base32(payload)
        if declared_digest not in (None, digest) and "warc-truncated" not in fields:
            error_message = "the payload does not have its declared digest"
    page_id = _parse_int64(fields.get("page-id"))
    refers_to = _parse_int64(fields.get("refers-to-page-id"))
    url = fields.get("warc-target-uri")
    return (
        record_type,
        page_id,
        url,
        refers_to,
        payload,
        length,
        digest,
        fields,
        error_message,
    )


def _parse_int64(text: str | None) -> int | None:
    is_number = text and re.fullmatch("-?[0-9]{1,19}", text)
    return int(text) if is_number and -(1 << 63) <= int(text) < 1 << 63 else None


def _write_files(
    folder: str,
    date: str,
    gzip_level: int | None,
    max_file_bytes: int,
    batches: Batches,
) -> Iterator[Sequence]:
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    records = (
        warc_records.serialise_record(*_build_page_record(page, date), gzip_level)
        for page in pages
    )
    stem = f"pages-{TaskContext.get().partitionId():05}"
    suffix = ".warc" if gzip_level is None else ".warc.gz"
    for first_record in records:
        n_bytes = n_records = 0
        with file_sets.new_file(folder, stem, suffix) as (name, out):
            for record in itertools.chain([first_record], records):
                n_bytes, n_records = n_bytes + out.write(record), n_records + 1
                if n_bytes >= max_file_bytes:
                    break
        yield [name], [n_bytes], [n_records]


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    digest = base64.b32encode(page["sha1"]).decode()

    def build_record_id(page_id: int | None) -> str:
        """Build a deterministic record id, so a revisit can derive the id of its response."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    http_header = warc_records.encode_header("HTTP/1.1 200 OK", http_fields)
    if page["refers_to"] is None:
        return fields, http_header + page["payload"]
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(page["refers_to"]),
        "Refers-To-Page-ID": page["refers_to"],
    }
    return fields | revisit_fields, http_header
