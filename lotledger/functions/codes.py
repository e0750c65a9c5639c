"""Column expressions that turn status words and cycles into report codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.text import fold

# The status word that marks a live account, compared after folding.
ACTIVE_ACCOUNT_STATUS = "ACTIVE"

# The connection status that marks a live meter connection, after folding.
ACTIVE_CONNECTION_STATUS = "ACTIVE"

# Cost centers by billing cycle: (label, first cycle, last cycle), inclusive.
COST_CENTER_BANDS: tuple[tuple[str, int, int], ...] = (
    ("Marina", 1, 4),
    ("Ord Community", 5, 10),
)
UNKNOWN_COST_CENTER = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_active_status(acct_status: Column | str) -> Column:
    """True for ACTIVE accounts (case and trailing blanks ignored), never null."""
    return F.coalesce(fold(acct_status) == F.lit(ACTIVE_ACCOUNT_STATUS), F.lit(False))


def is_active_connection(con_status: Column | str) -> Column:
    """True for Active meter connections (case and trailing blanks ignored)."""
    return F.coalesce(fold(con_status) == F.lit(ACTIVE_CONNECTION_STATUS), F.lit(False))


def status_priority(acct_status: Column | str) -> Column:
    """0 for an ACTIVE account, 1 for any other status, null included."""
    return F.when(is_active_status(acct_status), F.lit(0)).otherwise(F.lit(1))


def meter_tier(remove_date: Column | str, con_status: Column | str) -> Column:
    """Preference tier of a meter connection, 1 best.

    1: Active and not removed; 2: Active but removed; 3: not Active and not
    removed; 4: neither. A null status is not Active.
    """
    active = is_active_connection(con_status)
    installed = _col(remove_date).isNull()
    return (
        F.when(active & installed, F.lit(1))
        .when(active, F.lit(2))
        .when(installed, F.lit(3))
        .otherwise(F.lit(4))
    )


def cost_center(
    billing_cycle: Column | str,
    bands: Sequence[tuple[str, int, int]] = COST_CENTER_BANDS,
    default: str = UNKNOWN_COST_CENTER,
) -> Column:
    """Cost center whose inclusive cycle band holds the billing cycle.

    Cycles outside every band, and null cycles, get ``default``.
    """
    cycle = _col(billing_cycle)
    result: Column | None = None
    for label, low, high in bands:
        test = cycle.between(low, high)
        result = F.when(test, F.lit(label)) if result is None else result.when(test, F.lit(label))
    return F.lit(default) if result is None else result.otherwise(F.lit(default))
