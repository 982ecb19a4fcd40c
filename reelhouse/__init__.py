"""Catalogue warehouse on Spark.

Turns raw exports of a streaming-title catalogue into a typed staging table, a star schema
(type, add-date, country and genre dimensions, a title-genre bridge and a title fact table)
and the analyses and chart tables built on it. Everything is a lazy Spark DataFrame;
callers decide when to collect or write.
"""

__version__ = "0.1.0"
