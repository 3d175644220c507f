"""Reusable column expressions."""

from lodgeflow.functions.expressions import (
    band,
    exact_ratio,
    month_start,
    price_tier,
    rounded_product,
)

__all__ = ["band", "exact_ratio", "month_start", "price_tier", "rounded_product"]
