"""``DataFrame -> DataFrame`` operators.

Modules: ``cleaning`` (missing values, fills, trimming), ``selection`` (year
and origin choices), ``summaries`` (KPIs, group figures, top-k), ``binning``
(histogram and distance bins), ``correlation``, ``geo`` (state names and
dense volumes), ``quality`` (missing profile, preview), ``quantiles`` (exact
quantiles from value histograms), ``lookup`` (size-checked lookup joins),
``series`` (weekly and monthly series, decomposition), ``forecast`` (linear
and fixed Holt-Winters forecasts, bands, outlook), ``holt_winters``
(estimated Holt-Winters per series) and ``model`` (the price forest).
"""
