"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from storelens.functions.parsing import (
    MONEY,
    RATE,
    as_of_instant,
    count_value,
    is_plain_number,
    money_value,
    parse_time,
    rate_value,
    text_or_empty,
    ts_literal,
    utc_date,
)
from storelens.functions.metrics import pct_change, round_ratio, share_of
from storelens.functions.text import email_hash, strip_unicode_space, variant_label
from storelens.functions.labels import (
    SPEND_TIERS,
    STOCK_BADGES,
    STOCK_STATUSES,
    spend_tier,
    stock_badge,
    stock_status,
)
from storelens.functions.periods import PRESETS, period_bounds, today_of

__all__ = [
    "MONEY",
    "RATE",
    "PRESETS",
    "SPEND_TIERS",
    "STOCK_BADGES",
    "STOCK_STATUSES",
    "as_of_instant",
    "count_value",
    "email_hash",
    "is_plain_number",
    "money_value",
    "parse_time",
    "pct_change",
    "period_bounds",
    "rate_value",
    "round_ratio",
    "share_of",
    "spend_tier",
    "stock_badge",
    "stock_status",
    "strip_unicode_space",
    "text_or_empty",
    "today_of",
    "ts_literal",
    "utc_date",
    "variant_label",
]
