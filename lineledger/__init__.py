"""lineledger: retail order-line analytics on Spark.

Raw order lines are landed as a Bronze table, cleaned into Silver, modelled as
a star schema of sales and delivery facts (Gold), enriched with logistics
attributes and queried with business measures. Every step is a Spark
DataFrame plan; see README.md for the layout.
"""

__version__ = "0.1.0"
