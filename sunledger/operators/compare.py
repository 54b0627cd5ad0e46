"""Compare two tables of readings, regardless of row order and file layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.values import matching_condition_names
from sunledger.schema import KEY, MONTH, READING_COLUMNS, REPORTED_COLUMNS


def compute_month_checksums(readings: DataFrame) -> DataFrame:
    """Return each month's row count and sum of 64-bit row hashes, without shuffling input rows."""
    row_hash = F.xxhash64(*REPORTED_COLUMNS).cast("decimal(28,0)")
    return readings.groupBy(*MONTH).agg(
        F.count("*").alias("n_rows"), F.sum(row_hash).alias("fingerprint")
    )


def archive_diff(archived: DataFrame, published: DataFrame) -> DataFrame:
    """Return one row per key that is missing from one side or differs, with the changed columns."""
    compare_columns = [name for name in READING_COLUMNS if name not in KEY]
    left, right = F.col("ours"), F.col("theirs")
    joined = archived.select(*KEY, F.struct(*compare_columns).alias("ours")).join(
        published.select(*KEY, F.struct(*compare_columns).alias("theirs")), KEY, "full"
    )
    diff_kind = F.when(right.isNull(), "only_archive").when(
        left.isNull(), "only_bucket"
    )
    changed_columns = matching_condition_names(
        {name: left[name] != right[name] for name in compare_columns}
    )
    return joined.filter(~left.eqNullSafe(right)).select(
        *KEY,
        diff_kind.otherwise("changed").alias("kind"),
        F.when(diff_kind.isNull(), changed_columns).alias("changed_columns"),
    )


def tables_equal(archived: DataFrame, published: DataFrame) -> DataFrame:
    """Return one row stating whether the readings match exactly and how many keys differ."""
    n_differences = F.count("*")
    return archive_diff(archived, published).agg(
        (n_differences == 0).alias("equal"), n_differences.alias("n_differences")
    )
