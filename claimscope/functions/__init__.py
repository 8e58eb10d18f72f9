"""Column expressions shared by the operators: exact rounding and segment labels."""

from claimscope.functions.rounding import (
    cents,
    growth_pct,
    pct,
    pct_units,
    rate_minus_benchmark,
    round_half_even,
    round_half_up,
    rounded_ratio,
    scaled_round,
    safe_divide,
)
from claimscope.functions.segments import (
    BUSINESS_BAND_LABELS,
    PRICE_EDGES,
    RISK_BAND_LABELS,
    STAGE_LABELS,
    STAGE_MONTHS,
    band_order,
    day_lag,
    months_since_launch,
    price_band_report,
    price_band_sql,
    stage_calendar,
    stage_exact,
    stage_order,
)

__all__ = [
    "BUSINESS_BAND_LABELS",
    "PRICE_EDGES",
    "RISK_BAND_LABELS",
    "STAGE_LABELS",
    "STAGE_MONTHS",
    "band_order",
    "cents",
    "day_lag",
    "growth_pct",
    "months_since_launch",
    "pct",
    "pct_units",
    "price_band_report",
    "price_band_sql",
    "rate_minus_benchmark",
    "round_half_even",
    "round_half_up",
    "rounded_ratio",
    "scaled_round",
    "safe_divide",
    "stage_calendar",
    "stage_exact",
    "stage_order",
]
