"""Executor-side operations on archive files: read Parquet footers and validate legacy files."""

import sys

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

from sunledger.sources.file_tasks import Batches, locate

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_END_TIME_COLUMN = "period_end_time"
_MICROS = pa.timestamp("us", "UTC")

# The schema written by stand-alone collectors. The serial number may be dictionary-encoded.
LEGACY_COLUMNS = {
    "serial_number": pa.string(),
    "period_end_time": _MICROS,
    "period_duration": pa.duration("us"),
    "joules_produced": pa.uint32(),
    "ac_voltage_mV": pa.uint32(),
    "ac_current_mA": pa.uint32(),
    "dc_voltage_mV": pa.uint32(),
    "dc_current_mA": pa.uint32(),
    "ac_frequency_mHz": pa.uint32(),
    "inverter_temperature_Celsius": pa.int8(),
    "power_conversion_error_seconds": pa.int32(),
    "power_conversion_max_error_cycles": pa.int32(),
    "flags": pa.uint64(),
    "watt_hours_today": pa.uint16(),
    "year": pa.uint16(),
    "month": pa.uint8(),
}


def extents(batches: Batches) -> Batches:
    """Replace each ``uri`` with the file's row count and its min and max period end time."""
    for batch in batches:
        stats = [_read_file_stats(uri) for uri in batch["uri"].to_pylist()]
        batch = batch.drop_columns("uri")
        for index, name in enumerate(("n_rows", "start_micros", "end_micros")):
            batch = batch.append_column(
                name, pa.array([row[index] for row in stats], pa.int64())
            )
        yield batch


def _read_file_stats(uri: str) -> tuple[int, int | None, int | None]:
    fs, path = locate(uri)
    with fs.open_input_file(path) as stream:
        file, end_times = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us"), []
        column_index = file.schema.names.index(_END_TIME_COLUMN)
        for group in range(file.num_row_groups):
            stats = file.metadata.row_group(group).column(column_index).statistics
            if (
                stats is not None
                and stats.has_min_max
                and stats.physical_type == "INT64"
            ):
                end_times.append(pa.array([stats.min, stats.max], _MICROS))
            else:
                end_times += (
                    file.read_row_group(group, [_END_TIME_COLUMN])[_END_TIME_COLUMN]
                    .cast(_MICROS)
                    .chunks
                )
        bounds = pc.min_max(
            pa.chunked_array(end_times, _MICROS).cast(pa.int64())
        ).as_py()
        return file.metadata.num_rows, bounds["min"], bounds["max"]


def vet_legacy_files(root: str, batches: Batches) -> Batches:
    """Validate the file at each ``path`` with a full read, reporting any error in ``reasons``.

    A valid file is flagged ``misfiled`` if any reading belongs to another month's partition.
    """
    fs, base = locate(root)
    schema = pa.schema(
        {
            "path": pa.string(),
            "n_rows": pa.int64(),
            "misfiled": pa.bool_(),
            "reasons": pa.string(),
        }
    )
    for batch in batches:
        for path in batch["path"].to_pylist():
            # Read first, so a storage error fails the task instead of marking the file as corrupt.
            with fs.open_input_file(f"{base}/{path}") as stream:
                content = stream.read_buffer()
            try:
                result = _validate_file(
                    pq.ParquetFile(content), path.rpartition("/")[0]
                )
            except (pa.ArrowException, OSError, ValueError) as error:
                result = {"n_rows": 0, "misfiled": False, "reasons": str(error)}
            yield pa.RecordBatch.from_pylist([{"path": path, **result}], schema)


def _validate_file(file: pq.ParquetFile, partition: str) -> dict:
    dtypes = {
        field.name: _normalise_arrow_type(field.type) for field in file.schema_arrow
    }
    if mismatched_columns := sorted(
        {name for name, _ in dtypes.items() ^ LEGACY_COLUMNS.items()}
    ):
        raise ValueError(
            f"Missing, extra or wrongly typed columns: {', '.join(mismatched_columns)}"
        )
    months = set()
    for batch in file.iter_batches():
        if null_columns := [
            name for name in dtypes if pc.any(batch[name].is_null()).as_py()
        ]:
            raise ValueError(f"Nulls in {', '.join(null_columns)}")
        bounds = pc.min_max(batch[_END_TIME_COLUMN]).values()
        months |= {
            f"year={pc.year(end)}/month={pc.month(end)}"
            for end in bounds
            if end.is_valid
        }
    return {"n_rows": file.metadata.num_rows, "misfiled": bool(months - {partition})}


def _normalise_arrow_type(dtype: pa.DataType) -> pa.DataType:
    dtype = dtype.value_type if pa.types.is_dictionary(dtype) else dtype
    return pa.string() if dtype in (pa.large_string(), pa.string_view()) else dtype
