"""shoplens: Spark jobs for an online shop's daily order, review and shipment feeds.

The library loads three CSV feeds (orders, reviews, shipment deliveries) into
typed fact tables, in full or incrementally, checks them against declared
constraints, and keeps daily snapshots of three reports: orders placed on
public holidays by month, late and undelivered shipments, and a scorecard of
the most-reviewed product.  Every step is a DataFrame-to-DataFrame function on
Spark's public API, so the work is planned by Catalyst and runs distributed.
"""

__version__ = "0.1.0"
