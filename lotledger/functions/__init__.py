"""Column-level building blocks: formatting, matching and coding rules."""

from lotledger.functions.codes import (
    COST_CENTER_BANDS,
    UNKNOWN_COST_CENTER,
    cost_center,
    is_active_connection,
    is_active_status,
    meter_tier,
    status_priority,
)
from lotledger.functions.text import (
    account_number,
    address_key,
    contains_none,
    fold,
    service_address,
    trim_spaces,
    typed_address_key,
    us_date,
    utc_date,
    whole_days_between,
    whole_years_between,
    zero_pad,
)

__all__ = [
    "COST_CENTER_BANDS",
    "UNKNOWN_COST_CENTER",
    "account_number",
    "address_key",
    "contains_none",
    "cost_center",
    "fold",
    "is_active_connection",
    "is_active_status",
    "meter_tier",
    "service_address",
    "status_priority",
    "trim_spaces",
    "typed_address_key",
    "us_date",
    "utc_date",
    "whole_days_between",
    "whole_years_between",
    "zero_pad",
]
