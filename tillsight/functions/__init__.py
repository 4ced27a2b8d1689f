"""Column expressions shared by the operators; all are native Spark expressions."""

from tillsight.functions.cleaning import clean_store_name
from tillsight.functions.features import line_revenue, slot_order, time_slot
from tillsight.functions.numeric import hour_label, money_sum, money_zero, safe_ratio, to_double

__all__ = [
    "clean_store_name",
    "hour_label",
    "money_sum",
    "money_zero",
    "line_revenue",
    "safe_ratio",
    "slot_order",
    "time_slot",
    "to_double",
]
