"""Service addresses of lots, and matching or excluding lots by address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import address_key, contains_none, service_address, typed_address_key

# Street-address words that mark a sewer-lift or hydrant site rather than a
# customer service; such lots are left out of the meter inventories.
EXCLUDED_ADDRESS_FRAGMENTS: tuple[str, ...] = ("SEWER", "HYDRANT")


def lot_addresses(lot: DataFrame) -> DataFrame:
    """Per lot: category, one-line service address, city, state, zip and match key."""
    return lot.select(
        "lot_no",
        F.col("misc_2").alias("st_category"),
        service_address("street_number", "street_directional", "street_name", "addr_2").alias(
            "service_address"
        ),
        "city",
        "state",
        "zip",
    ).withColumn("address_key", address_key("service_address", "city", "state", "zip"))


def filter_address(addresses: DataFrame, typed: str | None) -> DataFrame:
    """Rows whose ``address_key`` equals the typed address, normalised alike.

    A missing, empty or all-space address keeps every row. Case does not
    matter, inner spaces must match, and a row with a null key (null city,
    state or zip) never matches.
    """
    wanted = typed_address_key(typed)
    if wanted is None:
        return addresses
    return addresses.where(F.col("address_key") == F.lit(wanted))


def exclude_addresses(
    addresses: DataFrame, fragments: Sequence[str] = EXCLUDED_ADDRESS_FRAGMENTS
) -> DataFrame:
    """Drop rows whose ``service_address`` contains any fragment, case ignored."""
    return addresses.where(contains_none("service_address", fragments))
