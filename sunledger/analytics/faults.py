"""Fault reports: status flags, conversion errors, stuck sensors and grid excursions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.flags import N_BITS, to_signed_bitmask, explode_bits
from sunledger.functions.readings import has_errors, has_plausible_period, period_span
from sunledger.functions.times import DAY, add_micros, time_bucket
from sunledger.operators.joins import join_summary
from sunledger.operators.medians import exact_medians
from sunledger.operators.series import (
    collapse_runs,
    max_before,
    label_periods,
    sum_before,
    with_neighbour,
    with_running_aggregates,
)
from sunledger.schema import KEY, MONTH
from sunledger.scratch import materialise

_SERIAL, _END = KEY
_SENSORS = [
    "ac_voltage_mv",
    "dc_voltage_mv",
    "dc_current_ma",
    "inverter_temperature_celsius",
]


def flag_bit_profile(readings: DataFrame) -> DataFrame:
    """Return counts and mean operating conditions for each of the 64 undocumented flag bits."""
    mean_cols = {
        "mean_joules": "joules_produced",
        "mean_ac_voltage_mv": "ac_voltage_mv",
        "mean_temperature_celsius": "inverter_temperature_celsius",
    }
    # Each inverter has few distinct bitmasks, so pre-aggregate by mask before exploding the bits.
    mask_totals = readings.groupBy(
        _SERIAL, to_signed_bitmask(F.col("flags")).alias("bits")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(has_errors()).alias("n_with_errors"),
        *[F.sum(F.col(name).cast("double")).alias(name) for name in mean_cols.values()],
    )
    bit_stats = (
        explode_bits(mask_totals, F.col("bits"))
        .groupBy("bit_no")
        .agg(
            F.sum("n").alias("n_readings"),
            F.count_distinct(_SERIAL).alias("n_inverters"),
            F.sum("n_with_errors").alias("n_with_errors"),
            *[
                (F.sum(name) / F.sum("n")).alias(alias)
                for alias, name in mean_cols.items()
            ],
        )
    )
    all_bits = readings.sparkSession.range(N_BITS).select(
        F.col("id").cast("int").alias("bit_no")
    )
    count_cols = ["n_readings", "n_inverters", "n_with_errors"]
    return all_bits.join(bit_stats, "bit_no", "left").fillna(0, count_cols)


def flag_bit_episodes(readings: DataFrame) -> DataFrame:
    """Return each run of consecutive readings with a flag bit set, per inverter and bit.

    Runs of identical bitmasks are collapsed first, so rows are generated only for bit transitions.
    Each falling edge is then paired with the preceding rising edge.
    """
    masks = readings.select(
        *KEY, to_signed_bitmask(F.col("flags")).alias("bits")
    ).dropna(subset="bits")
    runs = materialise(collapse_runs(masks, [_SERIAL], [_END], ["bits"]))
    # Append an empty sentinel run with no bits set to close any open episodes.
    sentinel_runs = runs.groupBy(_SERIAL).agg(
        add_micros(F.max("last_time"), 1).alias("first_time"),
        F.lit(0).cast("long").alias("bits"),
    )
    mask_changes = with_running_aggregates(
        runs.unionByName(sentinel_runs, allowMissingColumns=True),
        [_SERIAL],
        ["first_time"],
        time_bucket("first_time", DAY),
        n_before=sum_before(F.col("n_rows")),
        before=max_before(F.struct("last_time", "bits")),
    )
    changed_bits = F.col("bits").bitwiseXOR(F.zeroifnull("before.bits"))
    transitions = explode_bits(mask_changes, changed_bits)
    is_cleared = F.bit_get("bits", "bit_no") == 0
    return with_neighbour(
        transitions,
        [_SERIAL, "bit_no"],
        ["first_time"],
        ["first_time", "n_before"],
        keep=is_cleared,
    ).select(
        _SERIAL,
        "bit_no",
        F.col("previous.first_time").alias("first_end"),
        F.col("before.last_time").alias("last_end"),
        (F.col("n_before") - F.col("previous.n_before")).alias("n_readings"),
        F.when(F.col("n_rows").isNotNull(), F.col("first_time")).alias("cleared_at"),
    )


def conversion_error_leaders(readings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top N inverters by conversion error seconds, per site and month.

    Spark applies the limit in each task before the shuffle, so no task receives a whole large site.
    """
    rank_window = Window.partitionBy("site_id", *MONTH).orderBy(
        F.desc("error_seconds"), _SERIAL
    )
    aggregates = {
        "error_seconds": F.sum("power_conversion_error_seconds"),
        "n_error_readings": F.count("*"),
        "max_error_cycles": F.max("power_conversion_max_error_cycles"),
    }
    return (
        readings.filter(has_errors())
        .groupBy("site_id", *MONTH, _SERIAL)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .select(
            "site_id",
            *MONTH,
            F.row_number().over(rank_window).alias("place"),
            _SERIAL,
            *aggregates,
        )
        .filter(F.col("place") <= top_n)
    )


def frozen_sensors(readings: DataFrame, min_readings: int = 4) -> DataFrame:
    """Find runs of consecutive readings with identical voltages, current and temperature."""
    runs = collapse_runs(
        readings, [_SERIAL], [_END], _SENSORS, ["joules_produced"], min_readings
    )
    return runs.select(
        _SERIAL,
        F.col("first_time").alias("first_end"),
        F.col("last_time").alias("last_end"),
        F.col("n_rows").alias("n_readings"),
        F.col("joules_produced").alias("joules"),
    )


def grid_excursions(
    readings: DataFrame, voltage_percent: int = 10, frequency_percent: int = 1
) -> DataFrame:
    """Return merged intervals per site where any inverter had abnormal voltage or frequency.

    The baseline is the site median, so no nominal grid values need to be configured.
    """
    voltage = "ac_voltage_mv"
    frequency = "ac_frequency_mhz"
    valid_readings = readings.filter(
        has_plausible_period() & (F.col(voltage) > 0) & (F.col(frequency) > 0)
    )
    measurements = valid_readings.unpivot(
        "site_id", [voltage, frequency], "measure", "value"
    )
    site_medians = (
        exact_medians(measurements, ["site_id", "measure"], "value")
        .groupBy("site_id")
        .agg(
            *[
                F.max(F.when(F.col("measure") == name, F.col("median"))).alias(
                    f"normal_{name}"
                )
                for name in (voltage, frequency)
            ]
        )
    )

    def exceeds_tolerance(name: str, percent: int) -> Column:
        expected = F.col(f"normal_{name}")
        return F.abs(F.col(name) - expected) * 100 > expected * percent

    abnormal_readings = (
        join_summary(valid_readings, site_medians, ["site_id"])
        .filter(
            exceeds_tolerance(voltage, voltage_percent)
            | exceeds_tolerance(frequency, frequency_percent)
        )
        .withColumns(period_span())
        .select("site_id", _SERIAL, "start_time", "end_time", voltage, frequency)
    )
    return (
        label_periods(materialise(abnormal_readings), ["site_id"])
        .groupBy("site_id", F.col("period_start").alias("start_time"))
        .agg(
            F.max("end_time").alias("end_time"),
            F.count("*").alias("n_readings"),
            F.count_distinct(_SERIAL).alias("n_inverters"),
            F.min(voltage).alias("min_voltage_mv"),
            F.max(voltage).alias("max_voltage_mv"),
            F.min(frequency).alias("min_frequency_mhz"),
            F.max(frequency).alias("max_frequency_mhz"),
        )
    )
