"""Order, inventory and demand analytics on Spark.

Operators over the operating data of a multi-branch manufacturer: detail
views, KPIs, parameterised reports, monthly snapshots, a batch and streaming
stock ledger, batch document posting, document numbering, data-quality
repair and demand forecasting.
"""

__version__ = "0.1.0"
