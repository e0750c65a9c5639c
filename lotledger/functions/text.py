"""Column expressions for the text and date values that the reports print.

Every function takes and returns ``Column`` objects built from Spark's
built-in functions, so they stay inside whole-stage code generation and
never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Widths of the two parts of an account number: customer number, sequence.
CUSTOMER_DIGITS = 6
SEQUENCE_DIGITS = 3

# Street numbers are printed as at most this many characters.
STREET_NUMBER_WIDTH = 20

# Printed date format of every report date column (month/day/year).
US_DATE_FORMAT = "MM/dd/yyyy"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Comparison form of a code word: trailing blanks dropped, upper case.

    Status words are keyed in as ``ACTIVE``, ``Active `` or ``active``; all
    compare equal after folding. Leading blanks are kept on purpose, so
    `` ACTIVE`` is a different word.
    """
    return F.upper(F.rtrim(_col(c)))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (only spaces; tabs stay)."""
    return F.trim(_col(c))


def zero_pad(c: Column | str, width: int) -> Column:
    """Decimal text of ``c`` left-padded with zeros to ``width`` characters.

    Text longer than ``width`` becomes a single ``*`` before padding, so an
    over-wide number can never be mistaken for another, shorter one.
    """
    text = _col(c).cast("string")
    fitted = F.when(F.length(text) > width, F.lit("*")).otherwise(text)
    return F.lpad(fitted, width, "0")


def account_number(cust_no: Column | str, cust_sequence: Column | str) -> Column:
    """Account number ``xxxxxx-xxx``; null when either part is null."""
    return F.concat(
        zero_pad(cust_no, CUSTOMER_DIGITS),
        F.lit("-"),
        zero_pad(cust_sequence, SEQUENCE_DIGITS),
    )


def service_address(
    street_number: Column | str,
    street_directional: Column | str,
    street_name: Column | str,
    addr_2: Column | str,
) -> Column:
    """One-line service address.

    Number (cut to 20 characters), space, directional, space, street name,
    each null part read as empty; a unit line that holds anything other than
    spaces is appended after a space. Only the two ends are trimmed, so a
    missing directional leaves two inner spaces. Never null.
    """
    number = F.substring(_col(street_number).cast("string"), 1, STREET_NUMBER_WIDTH)
    unit = _col(addr_2)
    line = F.concat(
        F.coalesce(number, F.lit("")),
        F.lit(" "),
        F.coalesce(_col(street_directional), F.lit("")),
        F.lit(" "),
        F.coalesce(_col(street_name), F.lit("")),
        F.when(unit.isNotNull() & (trim_spaces(unit) != ""), F.concat(F.lit(" "), unit)).otherwise(
            F.lit("")
        ),
    )
    return trim_spaces(line)


def address_key(
    address: Column | str, city: Column | str, state: Column | str, zip_code: Column | str
) -> Column:
    """Normalised full address used to match a typed address.

    Address, city, state and zip joined by single spaces, trimmed at both
    ends and upper-cased. Null when any part is null, so such a lot never
    matches a typed address.
    """
    return F.upper(
        trim_spaces(
            F.concat(
                _col(address), F.lit(" "), _col(city), F.lit(" "), _col(state), F.lit(" "), _col(zip_code)
            )
        )
    )


def typed_address_key(value: str | None) -> str | None:
    """Normalise a typed address the way :func:`address_key` normalises lots.

    Returns ``None`` for a missing, empty or all-space value, meaning "no
    address filter".
    """
    if value is None:
        return None
    stripped = value.strip(" ")
    return stripped.upper() if stripped else None


def us_date(c: Column | str) -> Column:
    """Date as ``MM/dd/yyyy`` text; null stays null."""
    return F.date_format(_col(c), US_DATE_FORMAT)


def contains_none(c: Column | str, fragments: Iterable[str]) -> Column:
    """True when the text (null read as empty) contains none of the fragments.

    Case is ignored. With no fragments every row passes.
    """
    text = F.upper(F.coalesce(_col(c), F.lit("")))
    keep = F.lit(True)
    for fragment in fragments:
        keep = keep & ~text.contains(fragment.upper())
    return keep


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (both dates), as an int."""
    return F.datediff(_col(end), _col(start)).cast("int")


def whole_years_between(start: Column | str, end: Column | str) -> Column:
    """Whole years completed from date ``start`` to date ``end``.

    A year is completed on the anniversary; a 29 February start completes
    its year on 1 March in non-leap years.
    """
    s, e = _col(start), _col(end)
    not_yet = (F.month(e) * 100 + F.dayofmonth(e)) < (F.month(s) * 100 + F.dayofmonth(s))
    return (F.year(e) - F.year(s) - F.when(not_yet, 1).otherwise(0)).cast("int")
