"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from tidewater.functions.columns import (
    band_above,
    band_at_most,
    band_below,
    floored_days,
    lookup,
    mask_text,
    exact_amount,
    is_json_object,
    money_sum,
    nan_to_null,
    ntz_literal,
    title_case,
    wall_clock_micros,
    year_month,
)

__all__ = [
    "band_above", "band_at_most", "band_below", "floored_days", "lookup", "mask_text",
    "exact_amount", "is_json_object", "money_sum", "nan_to_null", "ntz_literal", "title_case", "wall_clock_micros",
    "year_month",
]
