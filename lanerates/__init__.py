"""Freight-bid analytics on Spark.

The package turns raw truck-freight auction rows into the tables a rate
dashboard shows: cleaned bids, headline KPIs, rankings, distance and rate
distributions, state volumes, weekly series with decomposition and
forecasts, and a random-forest price model.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans it and the same call serves one series or thousands of lanes.

Sub-packages:

* ``sources``   -- reading the bid tables and ingesting uploaded workbooks
* ``functions`` -- column expressions (routes, calendars, bins, statistics, labels)
* ``operators`` -- cleaning, selection, summaries, bins, series, forecasts, model
* ``plans``     -- named end-to-end jobs that read a table folder and return a result
* ``streaming`` -- Structured Streaming versions of the ingest and running counts
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
