"""Customer accounts: billed populations, per-lot account facts and orderings.

All per-lot choices (first connection, preferred account, latest ACTIVE
account, account in force on a date) are aggregates over ``lot_no``, so
any number of them share one shuffle of the account table and a lot with
very many accounts is combined map-side before it is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.codes import is_active_status
from lotledger.functions.text import account_number
from lotledger.operators.ranking import best_of, number_within_groups, unpack

ACCOUNT_KEY = ("cust_no", "cust_sequence")

# What a per-lot account choice carries along.
ACCOUNT_FIELDS = ("ub_master_id", "account_no", "acct_status", "connect_date", "final_date", "billing_cycle")


def as_date(value: dt.date | str | Column | None) -> Column:
    """A date parameter as a Column; None means today's date."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def with_account_number(accounts: DataFrame, name: str = "account_no") -> DataFrame:
    """Add the formatted ``xxxxxx-xxx`` account number."""
    return accounts.withColumn(name, account_number("cust_no", "cust_sequence"))


def lot_accounts(master: DataFrame) -> DataFrame:
    """Accounts attached to some lot, with their account number."""
    return with_account_number(master.where(F.col("lot_no").isNotNull())).select(
        "ub_master_id",
        "lot_no",
        "cust_no",
        "cust_sequence",
        "account_no",
        "acct_status",
        "billing_cycle",
        "connect_date",
        "final_date",
    )


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts whose status says ACTIVE, whatever their dates."""
    return accounts.where(is_active_status("acct_status"))


def in_force(as_of: dt.date | str | Column | None) -> Column:
    """True for accounts whose service interval contains the date.

    Both ends are inclusive, an open (null) end runs forever, and a null
    start never qualifies. Status is not looked at. A ``connect_date``
    carrying a time of day is compared as is.
    """
    d = as_date(as_of)
    return F.coalesce(
        (F.col("connect_date") <= d) & (F.col("final_date").isNull() | (F.col("final_date") >= d)),
        F.lit(False),
    )


def accounts_in_force(accounts: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Accounts in force on ``as_of`` (today when None), any status."""
    return accounts.where(in_force(as_of))


def billed_readings(hist: DataFrame, reading_year: int, reading_period: int) -> DataFrame:
    """Readings of one reading year and period with ``billed = 1``.

    The three tests are on bare columns, so they reach the Parquet scan
    and prune partitions of a table partitioned by year and period.
    """
    return hist.where(
        (F.col("reading_year") == F.lit(reading_year))
        & (F.col("reading_period") == F.lit(reading_period))
        & (F.col("billed") == F.lit(1))
    )


def billed_accounts(hist: DataFrame, reading_year: int, reading_period: int) -> DataFrame:
    """Distinct accounts billed in the period, with ``billed_account_no``.

    Repeated readings collapse map-side, so a bulk account with millions of
    readings leaves each task as one row.
    """
    distinct = billed_readings(hist, reading_year, reading_period).select(*ACCOUNT_KEY).distinct()
    return with_account_number(distinct, "billed_account_no")


def resolve_account_lots(billed: DataFrame, master: DataFrame) -> DataFrame:
    """Every account-master row (with a lot) of each billed account."""
    recorded = master.where(F.col("lot_no").isNotNull()).select("ub_master_id", *ACCOUNT_KEY, "lot_no")
    return billed.join(recorded, list(ACCOUNT_KEY), "inner")


def billed_lots(billed: DataFrame, master: DataFrame) -> DataFrame:
    """Distinct (billed account, lot) pairs; the lot need not exist."""
    return (
        resolve_account_lots(billed, master)
        .select(*ACCOUNT_KEY, "lot_no", "billed_account_no")
        .distinct()
    )


def restrict_to_lots(df: DataFrame, lots: DataFrame) -> DataFrame:
    """Rows of ``df`` whose lot is among ``lots``, each row once."""
    return df.join(lots.select("lot_no"), "lot_no", "left_semi")


# Per-lot choices, as aggregate Columns for ``groupBy("lot_no").agg``.


def _payload() -> list[Column]:
    return [F.col(c) for c in ACCOUNT_FIELDS]


def pick_preferred() -> Column:
    """Newest ACTIVE account, else newest of any status; then highest id."""
    return best_of(
        [is_active_status("acct_status").cast("int"), F.col("connect_date"), F.col("ub_master_id")],
        _payload(),
    )


def pick_latest_active() -> Column:
    """Newest ACTIVE account (null dates last), then highest id."""
    return best_of(
        [F.col("connect_date"), F.col("ub_master_id")], _payload(), when=is_active_status("acct_status")
    )


def pick_as_of(as_of: dt.date | str | Column | None) -> Column:
    """Newest account in force on the date, then highest id."""
    return best_of([F.col("connect_date"), F.col("ub_master_id")], _payload(), when=in_force(as_of))


def lot_account_facts(
    accounts: DataFrame, picks: Mapping[str, Column], *, first_connection: bool = True
) -> DataFrame:
    """One row per lot with the earliest connect date and the named choices.

    ``accounts`` must carry ``account_no`` (see :func:`lot_accounts`). Each
    choice becomes a struct column holding :data:`ACCOUNT_FIELDS`, null
    when the lot has no candidate.
    """
    aggs = [pick.alias(name) for name, pick in picks.items()]
    if first_connection:
        aggs.insert(0, F.min("connect_date").alias("first_connection_date"))
    return accounts.where(F.col("lot_no").isNotNull()).groupBy("lot_no").agg(*aggs)


def _single_choice(accounts: DataFrame, pick: Column, names: tuple[str, ...]) -> DataFrame:
    chosen = lot_account_facts(accounts, {"_chosen": pick}, first_connection=False)
    return unpack(chosen.where(F.col("_chosen").isNotNull()), "_chosen", names)


def first_connection(accounts: DataFrame) -> DataFrame:
    """Per lot: earliest non-null connect date of any account, any status."""
    return (
        accounts.where(F.col("lot_no").isNotNull())
        .groupBy("lot_no")
        .agg(F.min("connect_date").alias("first_connection_date"))
    )


def latest_active_account(accounts: DataFrame) -> DataFrame:
    """Per lot with an ACTIVE account: the newest one."""
    return _single_choice(
        accounts,
        pick_latest_active(),
        ("ub_master_id", "account_no", "connect_date", "final_date", "billing_cycle"),
    )


def preferred_account(accounts: DataFrame) -> DataFrame:
    """Per lot: newest ACTIVE account, or else newest account of any status."""
    return _single_choice(accounts, pick_preferred(), ACCOUNT_FIELDS)


def account_as_of(accounts: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Per lot with an account in force on ``as_of``: the newest such account."""
    return _single_choice(accounts, pick_as_of(as_of), ACCOUNT_FIELDS)


def active_account_count(accounts: DataFrame) -> DataFrame:
    """Per lot: number of ACTIVE accounts, each counted once."""
    return (
        active_accounts(accounts.where(F.col("lot_no").isNotNull()))
        .groupBy("lot_no")
        .agg(F.count(F.lit(1)).alias("active_account_count"))
    )


def active_account_list(accounts: DataFrame) -> DataFrame:
    """Per lot: its ACTIVE accounts' numbers, sorted as text, joined by ``", "``.

    The list is the output itself, so it is built per lot; lists are
    collected map-side first and only merged after the shuffle.
    """
    return (
        active_accounts(accounts.where(F.col("lot_no").isNotNull()))
        .groupBy("lot_no")
        .agg(F.array_join(F.sort_array(F.collect_list("account_no")), ", ").alias("active_accounts"))
    )


def account_tenancy_order(accounts: DataFrame) -> DataFrame:
    """Each account's place in its lot's sequence of tenancies.

    ``tenancy_no`` counts from 1 by connect date (nulls last), then id;
    ``tenancies`` is the lot's number of accounts. Numbering never puts a
    whole lot into one task.
    """
    on_lots = accounts.where(F.col("lot_no").isNotNull()).select("ub_master_id", "lot_no", "connect_date")
    numbered = number_within_groups(
        on_lots,
        ["lot_no"],
        [F.col("connect_date").asc_nulls_last(), F.col("ub_master_id").asc()],
        name="tenancy_no",
    )
    sizes = on_lots.groupBy("lot_no").agg(F.count(F.lit(1)).alias("tenancies")).checkpoint()
    return numbered.join(sizes, "lot_no").select(
        "ub_master_id",
        "lot_no",
        "tenancy_no",
        "tenancies",
        (F.col("tenancy_no") == F.col("tenancies")).alias("is_latest"),
    )
