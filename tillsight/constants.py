"""Fixed vocabularies and default parameters of the analyses."""

from __future__ import annotations

# Time slots of the day, in display order, with the first and last hour of each
# (inclusive). Hours outside every listed range fall into the last slot, Night.
TIME_SLOTS: tuple[tuple[str, int, int], ...] = (
    ("Morning", 5, 11),
    ("Afternoon", 12, 16),
    ("Evening", 17, 20),
)
NIGHT_SLOT = "Night"
SLOT_ORDER: tuple[str, ...] = ("Morning", "Afternoon", "Evening", "Night")

# Closed label sets of the product review.
ABC_CLASSES: tuple[str, ...] = ("A", "B", "C")
SEGMENTS: tuple[str, ...] = ("Hero", "Premium", "Long Tail", "Underperforming")

# ABC cut-offs on the running revenue share (inclusive upper bounds of A and B).
ABC_A_SHARE = 0.70
ABC_B_SHARE = 0.90

# Pareto defaults: share of revenue to reach, and the top fraction of products.
PARETO_SHARE = 0.80
TOP_FRACTION = 0.20

# Top-N bounds offered to users of the rankings.
TOP_N_DEFAULT = 10
TOP_N_MIN = 3
TOP_N_MAX = 30

# Store names whose spelling at the tills varies in case: the lower-case key
# maps to the canonical spelling.
STORE_ALIASES: dict[str, str] = {"miller's wharf": "Miller's Wharf"}

# Lateness: a line is late when it reaches the central system more than this
# many seconds after the sale; streams ignore lines later than the allowance.
LATE_THRESHOLD_SECONDS = 3600
LATENESS_ALLOWANCE = "40 days"
LATENESS_ALLOWANCE_SECONDS = 40 * 24 * 3600

# The four product keys that identify one row of a product rollup.
PRODUCT_KEYS: tuple[str, ...] = ("product_id", "product_detail", "product_category", "product_type")

# Identity of one sale line.
LINE_KEYS: tuple[str, ...] = ("transaction_id", "line_no")
