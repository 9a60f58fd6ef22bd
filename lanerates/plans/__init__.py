"""Named jobs: each takes a Spark session and a table folder and returns a DataFrame.

Modules group the jobs by dashboard area: ``cleaning`` (cleaned rows and
selection lists), ``summaries`` (KPIs, rankings, routes, data tab),
``distributions`` (bins, correlations, insights, states), ``series``
(weekly and monthly series, decomposition, forecasts), ``pricing`` (the
price forest) and ``dashboard`` (every tab for one selection).  Reference
SQL for DuckDB sits beside the jobs whose result SQL can state.
"""
