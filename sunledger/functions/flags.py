"""Helpers for parsing and decoding the unsigned 64-bit inverter status bitmask."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_BITS = 64

# Validate the whole string, because ``conv`` silently stops at the first invalid character.
# Anchor with ``\z``, because ``$`` would allow a trailing newline.
_HEX_MASK = r"\A0x[0-9a-fA-F]{1,16}\z"


def strip_hex_prefix(hex_string: Column) -> Column:
    """Strip the ``0x`` prefix. Return null unless the input is ``0x`` plus 1 to 16 hex digits."""
    return F.when(hex_string.rlike(_HEX_MASK), F.substr(hex_string, F.lit(3)))


def hex_to_uint64(hex_string: Column) -> Column:
    """Convert a ``0x``-prefixed hex mask to an exact ``decimal(20,0)``, or null if malformed."""
    return F.conv(strip_hex_prefix(hex_string), 16, 10).cast("decimal(20,0)")


def to_signed_bitmask(flags: Column) -> Column:
    """Reinterpret an unsigned mask as a signed bigint, or null if outside the uint64 range."""
    low = F.when(flags >= 0, flags)
    high = F.when(flags < Decimal(2**64), flags - Decimal(2**64))
    return F.when(flags < Decimal(2**63), low.cast("long")).otherwise(high.cast("long"))


def explode_bits(df: DataFrame, bitmask: Column) -> DataFrame:
    """Return one row per set bit, with its position in ``bit_no`` (0 is the least significant)."""
    exploded_df = df.withColumn(
        "bit_no", F.explode(F.sequence(F.lit(0), F.lit(N_BITS - 1)))
    )
    return exploded_df.filter(F.bit_get(bitmask, "bit_no") == 1)
