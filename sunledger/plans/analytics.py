"""Analytics plans over archived readings."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.analytics import (
    diagnosis,
    energy,
    faults,
    peers,
    performance,
    series,
    sketches,
)
from sunledger.plans.snapshot import Sandbox, read_table, read_tables
from sunledger.sources.filesystem import write_parquet


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_archive")


def _load_readings_and_gateways(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "reading_archive", "gateways")


def inverter_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy, peak power and operating hours per inverter and local day."""
    return energy.inverter_daily_energy(*_load_readings_and_gateways(spark, data_dir))


def daily_counter_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check archive completeness against each inverter's own daily counter."""
    return energy.daily_counter_check(*_load_readings_and_gateways(spark, data_dir))


def site_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's power at 15-minute intervals."""
    return energy.site_power_curve(_load_readings(spark, data_dir))


def energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly production by gateway, site and fleet."""
    return energy.energy_rollup(_load_readings(spark, data_dir))


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gateway's archive high-water mark and the size of its latest month."""
    return energy.high_water_marks(*_load_readings_and_gateways(spark, data_dir))


def temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate power, panel voltage and errors by site and temperature band."""
    return energy.temperature_profile(_load_readings(spark, data_dir))


def inverter_power_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's power, trailing one-hour mean and rate of change."""
    return series.inverter_power_series(_load_readings(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each inverter's time series to its endpoints, peaks and troughs."""
    return series.chart_downsample(_load_readings(spark, data_dir))


def resample_inverter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each inverter's power and temperature to 15-minute intervals."""
    return series.resample_inverter_readings(_load_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daytime gaps in each inverter's time series and the energy produced during them."""
    return series.reading_gaps(*_load_readings_and_gateways(spark, data_dir))


def underperforming_inverters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an inverter produced far less than a typical inverter at its site."""
    return performance.underperforming_inverters(
        *_load_readings_and_gateways(spark, data_dir)
    )


def yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend in each inverter's yield relative to its site."""
    return performance.yield_trend(*_load_readings_and_gateways(spark, data_dir))


def inverter_best_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peer whose output most closely tracks each inverter's output."""
    return peers.inverter_best_peer(_load_readings(spark, data_dir))


def diagnose_inverter_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely cause of any underperformance per inverter, with supporting evidence."""
    return diagnosis.diagnose_inverter_faults(
        *_load_readings_and_gateways(spark, data_dir)
    )


def flag_bit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often each flag bit is set and under what conditions."""
    return faults.flag_bit_profile(_load_readings(spark, data_dir))


def flag_bit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals during which each flag bit was set, per inverter."""
    return faults.flag_bit_episodes(_load_readings(spark, data_dir))


def conversion_error_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three inverters by conversion errors per site and month."""
    return faults.conversion_error_leaders(_load_readings(spark, data_dir))


def frozen_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings with identical measurements."""
    return faults.frozen_sensors(_load_readings(spark, data_dir))


def grid_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of abnormal grid voltage or frequency per site."""
    return faults.grid_excursions(_load_readings(spark, data_dir))


def approx_electrical_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of the electrical measurements at each site."""
    return sketches.approx_electrical_quantiles(_load_readings(spark, data_dir))


def approx_active_inverters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active inverter counts per site from stored daily sketches."""
    path = Sandbox(spark, data_dir).path("daily_sketches")
    write_parquet(
        sketches.daily_inverter_sketches(_load_readings(spark, data_dir)), path
    )
    return sketches.active_inverters(spark.read.parquet(path))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct readings per site in the landed polls."""
    return sketches.approx_distinct_readings(read_table(spark, data_dir, "raw_polls"))


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of buffer age and merge row counts."""
    return sketches.approx_metric_percentiles(
        read_table(spark, data_dir, "run_metrics")
    )
