"""Runnable queries and jobs over a folder of landed feed tables.

Each function takes a SparkSession and the folder holding the landed tables
(``listing_records``, ``forecast_records``, ...) and returns a DataFrame.
Jobs also write their tables, under an output folder given by the caller or,
by default, a fresh folder under the session's shared checkpoint folder.
"""
