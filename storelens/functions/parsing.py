"""Typing of raw text fields.

Source systems send numbers and times as text. These helpers turn them into
typed columns with one fixed rule each, independent of the session's time
zone and safe under ANSI mode (malformed input never raises here; the
quarantine job reports it instead).

Each rule exists as SQL expression text (``*_sql``, taking the SQL text of
its input, such as a column name or ``customer.id``) and as a Column
(same name without the suffix). Loaders build whole projections from the
SQL text with one ``selectExpr``, which Spark parses once on the JVM instead
of assembling the expression tree call by call from Python.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 6)

# Accepted time text: date, 'T', time to the second, then 'Z' or +HHMM/-HHMM.
TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXX"
# A plain decimal number with an optional sign, as the sources write amounts.
# ``\\z`` is the very end; ``$`` would also match before a final line break.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\\z"
# The notation itself, since the parser also takes a lower-case t or z.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{4})\\z"


def _sql(c: str | Column) -> str:
    if not isinstance(c, str):
        raise TypeError("pass the column as SQL text, for example 'total' or 'customer.id'")
    return c


def as_of_instant(as_of: str | datetime | None) -> datetime:
    """Normalise an ``as_of`` argument to an aware UTC datetime."""
    from storelens import DEFAULT_AS_OF

    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        text = as_of.strip().replace("Z", "+00:00")
        as_of = datetime.fromisoformat(text)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def epoch_micros(instant: datetime) -> int:
    delta = as_of_instant(instant) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(instant: datetime) -> Column:
    """A timestamp literal for an aware datetime, exact to the microsecond."""
    return F.expr(f"timestamp_micros({epoch_micros(instant)}L)")


def parse_time_sql(c: str) -> str:
    pattern = TIME_PATTERN.replace("'", "\\'")
    return f"CASE WHEN {_sql(c)} RLIKE '{TIME_TEXT}' THEN try_to_timestamp({_sql(c)}, '{pattern}') END"


def parse_time(c: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` + ``Z``/``±HHMM`` to a UTC timestamp.

    Anything else (null, empty, other notations, impossible dates) is NULL.
    """
    return F.expr(parse_time_sql(c))


def utc_date_sql(ts: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({_sql(ts)}) / 86400) AS INT))"


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    if isinstance(ts, str):
        return F.expr(utc_date_sql(ts))
    seconds = F.unix_seconds(ts)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))


def is_plain_number_sql(c: str) -> str:
    return f"({_sql(c)} RLIKE '{PLAIN_NUMBER}')"


def is_plain_number(c: str) -> Column:
    """True when the text is a plain decimal number with an optional sign."""
    return F.expr(is_plain_number_sql(c))


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def money_value_sql(c: str) -> str:
    c = _sql(c)
    return f"CASE WHEN {_missing_sql(c)} THEN CAST(0 AS DECIMAL(18,2)) ELSE try_cast({c} AS DECIMAL(18,2)) END"


def money_value(c: str) -> Column:
    """Amount text to ``decimal(18,2)``: null or empty is 0, else rounded
    half away from zero to 2 places (the cast itself rounds that way, in one
    step, so no intermediate precision can round twice)."""
    return F.expr(money_value_sql(c))


def rate_value_sql(c: str) -> str:
    c = _sql(c)
    return f"CASE WHEN {_missing_sql(c)} THEN CAST(0 AS DECIMAL(18,6)) ELSE try_cast({c} AS DECIMAL(18,6)) END"


def rate_value(c: str) -> Column:
    """Rate text to ``decimal(18,6)``: null or empty is 0, else rounded half
    away from zero to 6 places."""
    return F.expr(rate_value_sql(c))


def count_value_sql(c: str) -> str:
    c = _sql(c)
    return (
        f"CAST(CASE WHEN {_missing_sql(c)} THEN 0 "
        f"ELSE try_cast(try_cast({c} AS DECIMAL(38,10)) AS BIGINT) END AS BIGINT)"
    )


def count_value(c: str) -> Column:
    """Count text to ``bigint``: null or empty is 0, else the integer; NULL when too large."""
    return F.expr(count_value_sql(c))


def text_or_empty_sql(c: str) -> str:
    return f"coalesce(CAST({_sql(c)} AS STRING), '')"


def text_or_empty(c: str) -> Column:
    """Copy a text column, with NULL replaced by ''."""
    return F.expr(text_or_empty_sql(c))
