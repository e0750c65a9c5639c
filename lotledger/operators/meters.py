"""Meter connections and devices: validity rules, ranking and per-lot choice.

A connection is joined to its device once; the chosen meter carries the
device's serial number and model id along, so reports need only one more
lookup, into the small model table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.codes import meter_tier
from lotledger.functions.text import contains_none
from lotledger.operators.ranking import best_of, broadcast_if_small, number_within_groups, unpack

# Serial-number marks of meters that never serve as a lot's meter: "-S"
# marks a sewer deduct meter, "HYDRANT" a hydrant meter.
SEWER_SERIAL_FRAGMENT = "-S"
HYDRANT_SERIAL_FRAGMENT = "HYDRANT"

# The billed summary drops sewer meters only; the inventories drop both.
BILLED_SUMMARY_SERIAL_FRAGMENTS: tuple[str, ...] = (SEWER_SERIAL_FRAGMENT,)
INVENTORY_SERIAL_FRAGMENTS: tuple[str, ...] = (SEWER_SERIAL_FRAGMENT, HYDRANT_SERIAL_FRAGMENT)

# What a per-lot meter choice carries along.
METER_FIELDS = ("ub_meter_con_id", "ub_device_id", "install_date", "serial_no", "ub_device_type_id", "meter_tier")

MODEL_FIELDS = ("manufacturer", "model_no", "device_size", "meter_type")


def connections_with_keys(con: DataFrame) -> DataFrame:
    """Connections that carry both a connection id and a lot."""
    return con.where(F.col("ub_meter_con_id").isNotNull() & F.col("lot_no").isNotNull())


def connection_devices(con: DataFrame, device: DataFrame) -> DataFrame:
    """Connections with their device's serial, model id and active flag.

    Connections to unknown devices drop out; devices are unique, so no
    connection is repeated.
    """
    return con.select(
        "ub_meter_con_id", "lot_no", "ub_device_id", "install_date", "remove_date", "con_status"
    ).join(device.select("ub_device_id", "serial_no", "ub_device_type_id", "active"), "ub_device_id", "inner").select(
        "ub_meter_con_id",
        "lot_no",
        "ub_device_id",
        "install_date",
        "remove_date",
        "con_status",
        "serial_no",
        "ub_device_type_id",
        "active",
    )


def exclude_serials(df: DataFrame, fragments: Sequence[str] = INVENTORY_SERIAL_FRAGMENTS) -> DataFrame:
    """Drop rows whose serial contains any fragment, case ignored; null serials stay."""
    return df.where(contains_none("serial_no", fragments))


def _valid_active() -> Column:
    return F.col("remove_date").isNull() & F.coalesce(F.col("active") == 1, F.lit(False))


def valid_active_meters(
    con_devices: DataFrame, fragments: Sequence[str] = BILLED_SUMMARY_SERIAL_FRAGMENTS
) -> DataFrame:
    """Connections that count as valid and active meters for the billed summary.

    Keys present, not removed, device active, serial without a sewer mark.
    Connection status is not looked at.
    """
    return exclude_serials(connections_with_keys(con_devices), fragments).where(_valid_active())


def eligible_meters(
    con_devices: DataFrame, fragments: Sequence[str] = INVENTORY_SERIAL_FRAGMENTS
) -> DataFrame:
    """Connections an inventory may show, with their ``meter_tier``.

    Serial exclusions apply before any ranking, so a lot whose best meter
    is excluded shows its next one.
    """
    return exclude_serials(connections_with_keys(con_devices), fragments).withColumn(
        "meter_tier", meter_tier("remove_date", "con_status")
    )


def ranked_meters(con_devices: DataFrame) -> DataFrame:
    """Every eligible connection numbered within its lot: best tier, then highest id."""
    return number_within_groups(
        eligible_meters(con_devices),
        ["lot_no"],
        [F.col("meter_tier").asc(), F.col("ub_meter_con_id").desc()],
        name="rn",
    )


def _meter_payload() -> list[Column]:
    return [F.col(c) for c in METER_FIELDS]


def lot_meter_facts(
    con_devices: DataFrame, *, best: bool = True, latest_valid: bool = False
) -> DataFrame:
    """One row per lot with its chosen meters, in one shuffle of the connections.

    ``best``: the eligible connection with the lowest tier, then highest id.
    ``latest_valid``: the valid active connection with the highest id.
    Each is a struct of :data:`METER_FIELDS`, null when the lot has none.
    """
    candidates = exclude_serials(connections_with_keys(con_devices), BILLED_SUMMARY_SERIAL_FRAGMENTS)
    candidates = candidates.withColumn("meter_tier", meter_tier("remove_date", "con_status"))
    extra = [f for f in INVENTORY_SERIAL_FRAGMENTS if f not in BILLED_SUMMARY_SERIAL_FRAGMENTS]
    aggs = []
    if best:
        aggs.append(
            best_of(
                [-F.col("meter_tier"), F.col("ub_meter_con_id")],
                _meter_payload(),
                when=contains_none("serial_no", extra),
            ).alias("best_meter")
        )
    if latest_valid:
        aggs.append(
            best_of([F.col("ub_meter_con_id")], _meter_payload(), when=_valid_active()).alias(
                "latest_valid_meter"
            )
        )
    return candidates.groupBy("lot_no").agg(*aggs)


def best_meter(con_devices: DataFrame) -> DataFrame:
    """Per lot: its best eligible connection (tier, then highest id)."""
    facts = lot_meter_facts(con_devices, best=True)
    return unpack(
        facts.where(F.col("best_meter").isNotNull()),
        "best_meter",
        ("ub_meter_con_id", "ub_device_id", "install_date", "meter_tier", "serial_no", "ub_device_type_id"),
    )


def latest_valid_meter(con_devices: DataFrame) -> DataFrame:
    """Per lot: its valid active connection with the highest id, install date aside."""
    facts = lot_meter_facts(con_devices, best=False, latest_valid=True)
    return unpack(
        facts.where(F.col("latest_valid_meter").isNotNull()),
        "latest_valid_meter",
        ("ub_meter_con_id", "ub_device_id", "install_date", "serial_no", "ub_device_type_id"),
    )


def model_lookup(device_type: DataFrame) -> DataFrame:
    """The meter-model table ready to join, broadcast when it is small."""
    return broadcast_if_small(device_type.select("ub_device_type_id", *MODEL_FIELDS))


def attach_model(df: DataFrame, device_type: DataFrame) -> DataFrame:
    """Add model details by ``ub_device_type_id``; unknown models give nulls."""
    return df.join(model_lookup(device_type), "ub_device_type_id", "left")


def attach_meter_details(con: DataFrame, device: DataFrame, device_type: DataFrame) -> DataFrame:
    """Every connection with serial and model details; none dropped or repeated."""
    with_device = con.select("ub_meter_con_id", "lot_no", "ub_device_id").join(
        device.select("ub_device_id", "serial_no", "ub_device_type_id"), "ub_device_id", "left"
    )
    return attach_model(with_device, device_type).select(
        "ub_meter_con_id", "lot_no", "ub_device_id", "serial_no", *MODEL_FIELDS
    )
