"""Column-level helpers shared by the operators."""

from keepwise.functions.scalars import (
    CANCELED_LABELS,
    canceled,
    clean_text,
    lower_trim,
    padded_id,
    stable_hash,
    strip_ws,
)
from keepwise.functions.time import (
    as_date,
    date_literal_array,
    month_start,
    timestamp_literal,
    utc_date,
    utc_midnight,
    utc_timestamp_from_text,
)

__all__ = [
    "CANCELED_LABELS",
    "as_date",
    "canceled",
    "clean_text",
    "date_literal_array",
    "lower_trim",
    "month_start",
    "padded_id",
    "stable_hash",
    "strip_ws",
    "timestamp_literal",
    "utc_date",
    "utc_midnight",
    "utc_timestamp_from_text",
]
