"""Column functions: day keys, day validation, text casts and label normal forms."""

from salesmart.functions.days import (
    as_text,
    check_day,
    day_key,
    day_start,
    days_between,
    is_well_formed_day,
    utc_date,
    utc_timestamp_text,
    whole_days_between,
)
from salesmart.functions.text import label_normal_form

__all__ = [
    "as_text",
    "check_day",
    "day_key",
    "day_start",
    "days_between",
    "is_well_formed_day",
    "label_normal_form",
    "utc_date",
    "utc_timestamp_text",
    "whole_days_between",
]
