"""marquee: a Spark-native pipeline for ticketed-event schedules.

Raw event search results, city weather forecasts and public-holiday lookups
are landed as nested records or unparsed API response bodies. marquee turns
them into clean, typed tables and joins them into a date-ordered schedule that
shows each event's venue, genre, ticket prices, day and night forecast and
holidays, plus the data-quality, history and streaming jobs around it.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
