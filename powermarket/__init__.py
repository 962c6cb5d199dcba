"""Electricity price and generation analytics on Apache Spark.

Transforms raw day-ahead price and generation documents into typed time series (silver), market tables
(gold) and a star schema for analyzing when power is cheapest and how renewables affect prices.
"""

__version__ = "0.1.0"
