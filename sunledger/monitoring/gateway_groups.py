"""Group gateways that report the same inverters, as their polls must be deduplicated together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.components import connected_components
from sunledger.operators.joins import join_summary
from sunledger.operators.normalise import parse_and_validate_polls, is_valid
from sunledger.scratch import materialise


def gateway_groups(polls: DataFrame) -> DataFrame:
    """Return each gateway's group id (its lowest member) with its gateway and inverter counts.

    Empty or all-zero serials are placeholders and create no edges. Gateways that share an
    inverter are each linked to the one with the lowest id, which needs only one edge per gateway.
    """
    serial = F.col("serial_number")
    valid_serial = F.when(is_valid() & serial.rlike("[^0]"), serial).alias(
        "serial_number"
    )
    gateway_serials = materialise(
        parse_and_validate_polls(polls).select("gateway_id", valid_serial).distinct()
    )
    hubs = (
        gateway_serials.dropna().groupBy(serial).agg(F.min("gateway_id").alias("hub"))
    )
    hubs = materialise(hubs)
    edges = (
        gateway_serials.join(hubs, "serial_number")
        .select("gateway_id", "hub")
        .toDF("node", "other")
    )
    roots = connected_components(edges).toDF("gateway_id", "root")

    # Count each inverter only at its hub (lowest gateway id) to avoid double counting in a group.
    inverter_counts = (
        hubs.select(F.col("hub").alias("gateway_id"), F.lit(1).alias("n_inverters"))
        .unionByName(
            gateway_serials.select("gateway_id", F.lit(0).alias("n_inverters"))
        )
        .groupBy("gateway_id")
        .agg(F.sum("n_inverters").alias("n_inverters"))
    )
    members = inverter_counts.join(roots, "gateway_id", "left").withColumn(
        "group_id", F.coalesce("root", "gateway_id")
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("n_gateways"), F.sum("n_inverters").alias("n_inverters")
    )
    return join_summary(
        members.select("gateway_id", "group_id"), groups, ["group_id"]
    ).select("gateway_id", "group_id", "n_gateways", "n_inverters")
