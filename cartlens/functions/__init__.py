"""Column expressions used across jobs."""

from cartlens.functions.expressions import (
    day_of_week,
    days_between,
    epoch_days,
    is_weekend,
    micros_between,
    money_sum,
    present_price,
    timestamp_text,
    total_value,
)
