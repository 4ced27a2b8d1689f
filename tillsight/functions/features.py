"""Derived sale-line features: line revenue, hour of day and time slot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.constants import NIGHT_SLOT, SLOT_ORDER, TIME_SLOTS
from tillsight.schemas import AMOUNT


def line_revenue(qty: str = "transaction_qty", price: str = "unit_price") -> Column:
    """Exact quantity x unit price as DECIMAL(38,2); negative for refunds."""
    return (F.col(qty).cast("decimal(20,0)") * F.col(price)).cast(AMOUNT)


def time_slot(hour: Column | str, slots: Sequence[tuple[str, int, int]] = TIME_SLOTS,
              otherwise: str = NIGHT_SLOT) -> Column:
    """Slot label for an hour of day; hours outside every range get ``otherwise``."""
    h = F.col(hour) if isinstance(hour, str) else hour
    out = None
    for name, first, last in slots:
        cond = h.between(first, last)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(otherwise)) if out is not None else F.lit(otherwise)


def slot_order(slot: Column | str, order: Sequence[str] = SLOT_ORDER) -> Column:
    """1-based display position of a slot label; null for a label outside the list."""
    s = F.col(slot) if isinstance(slot, str) else slot
    pos = F.array_position(F.array(*[F.lit(x) for x in order]), s).cast("int")
    return F.nullif(pos, F.lit(0))
