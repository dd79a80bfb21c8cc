"""orderlens: order-fulfilment and inventory analytics on Spark DataFrames.

The package answers how many customer orders go partly or wholly unshipped and
which item, supplier and stock factors go with those failures.  Every operator
is a plain function from DataFrames to DataFrames; jobs in ``orderlens.plans``
read a folder of tables and return a result DataFrame.
"""

__all__ = ["functions", "models", "operators", "plans", "sources", "streaming", "tables"]
