"""Production totals by inverter, gateway, site and fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.flags import N_BITS, explode_bits
from sunledger.functions.readings import (
    JOULES_PER_WH,
    has_errors,
    has_plausible_period,
    has_positive_duration,
    mean_watts,
    watts,
)
from sunledger.functions.times import (
    MINUTE,
    SECOND,
    floor_div,
    month_floor,
    add_micros,
    utc_date,
    utc_hour,
)
from sunledger.schema import MONTH

QUARTER_HOUR = 15 * MINUTE


def with_local_time(readings: DataFrame, gateways: DataFrame) -> DataFrame:
    """Add ``local_date`` and ``local_hour`` from the period end and the gateway's UTC offset."""
    offsets = gateways.select("gateway_id", F.col("utc_offset_minutes").cast("long"))
    local_time = add_micros(
        "period_end_time", F.zeroifnull("utc_offset_minutes") * MINUTE
    )
    return (
        readings.join(offsets, "gateway_id", "left")
        .withColumns(
            {"local_date": utc_date(local_time), "local_hour": utc_hour(local_time)}
        )
        .drop("utc_offset_minutes")
    )


def inverter_daily_energy(readings: DataFrame, gateways: DataFrame) -> DataFrame:
    """Return energy, peak power and operating hours per inverter and local day."""
    return (
        with_local_time(readings, gateways)
        .groupBy("serial_number", "local_date")
        .agg(
            F.count("*").alias("n_readings"),
            (F.sum("joules_produced") / JOULES_PER_WH).alias("energy_wh"),
            F.max(watts()).alias("peak_watts"),
            F.min("period_end_time").alias("first_end"),
            F.max("period_end_time").alias("last_end"),
        )
    )


def site_inverter_days(readings: DataFrame, gateways: DataFrame) -> DataFrame:
    """Aggregate reading counts and joules by site, local day and inverter for peer comparison."""
    return (
        with_local_time(readings, gateways)
        .groupBy("site_id", "local_date", "serial_number")
        .agg(F.count("*").alias("n_readings"), F.sum("joules_produced").alias("joules"))
    )


def daily_counter_check(readings: DataFrame, gateways: DataFrame) -> DataFrame:
    """Reconcile archived energy against each inverter's daily energy counter."""
    counter_joules = F.col("counter_wh").cast("long") * JOULES_PER_WH
    archived_joules = F.col("archived_joules")
    return (
        with_local_time(readings, gateways)
        .groupBy("serial_number", "local_date")
        .agg(
            F.max("watt_hours_today").alias("counter_wh"),
            F.sum("joules_produced").alias("archived_joules"),
        )
        .withColumn(
            "coverage", archived_joules / F.when(counter_joules > 0, counter_joules)
        )
        .withColumn(
            "complete", F.abs(archived_joules - counter_joules) <= JOULES_PER_WH
        )
    )


def site_power_curve(readings: DataFrame, step: int = QUARTER_HOUR) -> DataFrame:
    """Resample site power to fixed time slots, prorating each reading's energy over its period.

    A distinct count of inverters would shuffle one row per inverter and slot. To reduce the
    shuffle, each inverter's slot coverage is packed into 64-bit bitmaps instead.
    """
    end = F.unix_micros("period_end_time")
    duration = F.col("period_duration")
    slot = F.col("slot")
    start = end - duration
    slots = F.sequence(floor_div(start, step), floor_div(end - 1, step))
    reading_slots = readings.filter(has_plausible_period()).withColumn(
        "slot", F.explode(slots)
    )

    overlap = F.least(end, (slot + 1) * step) - F.greatest(start, slot * step)
    prorated_joules = F.col("joules_produced") * (overlap / duration)
    block = floor_div(slot, N_BITS).alias("block")
    slot_bitmaps = reading_slots.groupBy("site_id", "serial_number", block).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(pmod(slot, {N_BITS})))")).alias("slots")
    )
    inverter_slots = explode_bits(slot_bitmaps, F.col("slots")).select(
        "site_id",
        (F.col("block") * N_BITS + F.col("bit_no")).alias("slot"),
        "serial_number",
    )
    return (
        reading_slots.select("site_id", "slot", prorated_joules.alias("joules"))
        .unionByName(inverter_slots, allowMissingColumns=True)
        .groupBy("site_id", F.timestamp_micros(slot * step).alias("slot_start"))
        .agg(
            F.sum("joules").alias("joules"),
            (F.sum("joules") / (step / SECOND)).alias("mean_watts"),
            F.count("serial_number").alias("n_inverters"),
        )
    )


def energy_rollup(readings: DataFrame) -> DataFrame:
    """Roll up monthly energy totals at the ``gateway``, ``site`` and ``fleet`` levels.

    Readings are pre-aggregated per inverter, so only those totals are expanded per grouping set.
    """
    group_cols = [*MONTH, "site_id", "gateway_id"]
    level = (
        F.when(F.grouping("site_id") == 1, "fleet")
        .when(F.grouping("gateway_id") == 1, "site")
        .otherwise("gateway")
    )
    return (
        readings.groupBy(*group_cols, "serial_number")
        .agg(F.count("*").alias("n_readings"), F.sum("joules_produced").alias("joules"))
        .groupingSets([group_cols, [*MONTH, "site_id"], MONTH], *group_cols)
        .agg(
            level.alias("level"),
            F.sum("n_readings").alias("n_readings"),
            F.count_distinct("serial_number").alias("n_inverters"),
            F.sum("joules").alias("joules"),
        )
        .select("level", *group_cols, "n_readings", "n_inverters", "joules")
    )


def high_water_marks(readings: DataFrame, gateways: DataFrame) -> DataFrame:
    """Return each gateway's archived time range and the row count of its latest month."""
    end = F.col("period_end_time")
    # Grouping sets aggregate by (gateway, month) and by (gateway, inverter) in a single scan.
    subtotals = (
        readings.withColumn("month_start", month_floor(end))
        .groupingSets(
            [["gateway_id", "month_start"], ["gateway_id", "serial_number"]],
            "gateway_id",
            "month_start",
            "serial_number",
        )
        .agg(
            F.count("*").alias("n"), F.min(end).alias("first"), F.max(end).alias("last")
        )
    )
    gateway_stats = subtotals.groupBy("gateway_id").agg(
        F.sum(F.when(F.col("month_start").isNotNull(), F.col("n"))).alias("n_rows"),
        F.count("serial_number").alias("n_inverters"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
        utc_date(F.max("last")).alias("last_date"),
        F.max("month_start").alias("month_start"),
        F.max_by("n", "month_start").alias("n_rows_latest_month"),
    )
    all_gateways = gateway_stats.join(
        gateways.select("gateway_id"), "gateway_id", "full"
    )
    return all_gateways.fillna(0, ["n_rows", "n_inverters", "n_rows_latest_month"])


def temperature_profile(readings: DataFrame, band_celsius: int = 5) -> DataFrame:
    """Aggregate power, panel voltage and conversion errors by site and inverter temperature band."""
    temperature = F.col("inverter_temperature_celsius").cast("int")
    band = temperature - F.pmod(temperature, F.lit(band_celsius))
    return (
        readings.filter(has_positive_duration())
        .groupBy("site_id", band.alias("band_celsius"))
        .agg(
            F.count("*").alias("n_readings"),
            mean_watts().alias("mean_watts"),
            F.avg("dc_voltage_mv").alias("mean_dc_voltage_mv"),
            (F.count_if(has_errors()) / F.count("*")).alias("error_share"),
        )
    )
