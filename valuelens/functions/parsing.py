"""Column expressions that read delivered order text.

Delivered files carry every field as text.  These expressions decide what is
missing, parse ids, times and amounts strictly (anything else becomes null),
and test statuses against the allowed set.  All of them are built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text tokens that count as a missing field (compared exactly, no trimming).
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null"]

# The five order statuses a delivery may use (compared after lower-casing).
ALLOWED_STATUSES = ["completed", "shipped", "processing", "cancelled", "returned"]

# Statuses that do not count towards a customer's value.
EXCLUDED_STATUSES = ["cancelled", "returned"]

REQUIRED_COLUMNS = ["customer_id", "order_id", "order_date", "order_value", "order_status"]

_ID_RE = r"^\s*([0-9]+)(\.0)?\s*$"
_AMOUNT_RE = r"^\s*(-?[0-9]+(\.[0-9]{1,2})?)\s*$"
_EDGE_SPACE_RE = r"^\s+|\s+$"
# yyyy-MM-dd, optionally followed by ' HH:mm:ss' or 'THH:mm:ss'
_ISO_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
# MM/dd/yyyy
_US_DATE_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the text is null or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(MISSING_TOKENS)


def present(c: Column | str) -> Column:
    """The text, or null when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def parse_id(c: Column | str) -> Column:
    """Digits, optionally followed by '.0', as a bigint; anything else null."""
    c = present(c)
    digits = F.regexp_extract(c, _ID_RE, 1)
    return F.when(c.rlike(_ID_RE), digits.try_cast("bigint"))


def parse_amount(c: Column | str) -> Column:
    """An optional '-', digits and up to two decimals, as decimal(18,2)."""
    c = present(c)
    number = F.regexp_extract(c, _AMOUNT_RE, 1)
    return F.when(c.rlike(_AMOUNT_RE), number.try_cast("decimal(18,2)"))


def parse_order_time(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD', 'YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DDTHH:MM:SS' or
    'MM/DD/YYYY' (surrounding white space ignored) into timestamp_ntz;
    impossible dates and times give null.

    Two pattern tests pick the form; the text is then rewritten to the ISO
    form and cast, which rejects impossible calendar dates and times."""
    text = F.regexp_replace(present(c), _EDGE_SPACE_RE, "")
    iso = text.rlike(_ISO_TIME_RE)
    us = text.rlike(_US_DATE_RE)
    iso_text = F.translate(text, "T", " ")
    us_text = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 1, 2), F.lit("-"),
                       F.substring(text, 4, 2))
    return F.when(iso, iso_text.try_cast("timestamp_ntz")).when(us, us_text.try_cast("timestamp_ntz"))


def status_allowed(c: Column | str) -> Column:
    """True when the lower-cased, untrimmed status is one of the five;
    false for anything else, including a missing status."""
    c = present(c)
    return F.coalesce(F.lower(c).isin(ALLOWED_STATUSES), F.lit(False))


def counts_for_value(c: Column | str) -> Column:
    """Database dialect: a status counts when present and, lower-cased, is
    neither cancelled nor returned."""
    c = _col(c)
    return c.isNotNull() & ~F.lower(c).isin(EXCLUDED_STATUSES)


def counts_for_value_lenient(c: Column | str) -> Column:
    """Dataframe dialect: drop only the exact texts 'cancelled' and 'returned';
    a null status is kept."""
    c = _col(c)
    return c.isNull() | ~c.isin(EXCLUDED_STATUSES)


def typed_orders(raw: DataFrame) -> DataFrame:
    """Type a delivery of text rows: ids, time and amount parsed, status kept
    as written (null when missing), every other column copied in place."""
    parsers = {
        "customer_id": parse_id,
        "order_id": parse_id,
        "order_date": parse_order_time,
        "order_value": parse_amount,
        "order_status": present,
    }
    cols = [
        parsers[name](name).alias(name) if name in parsers else F.col(name)
        for name in raw.columns
    ]
    return raw.select(*cols)
