"""tillsight: retail sales and product-portfolio analytics on Spark DataFrames.

The library turns a raw feed of till lines into clean sale lines and answers the
questions a sales dashboard asks of them: headline figures, revenue breakdowns,
product rankings, Pareto concentration, ABC classes and popularity/revenue
segments, each for a selection of stores, categories and product types.

Every analysis is a lazy ``DataFrame -> DataFrame`` function built from native
Spark expressions, so Catalyst plans it as one query and it runs unchanged on a
laptop or a cluster.
"""

from tillsight.operators.selection import Selection

__all__ = ["Selection"]
