"""Reusable DataFrame operators.

* ``trades``      typed, deduplicated trades from raw ticks; quarantine of invalid trades
* ``ordering``    running totals and positions by block prefix sums (no whole-series tasks)
* ``bars``        time, tick, volume and dollar bars; empty-period filling
* ``latest``      latest version per key (downloads, releases, publications)
* ``returns``     simple (carried forward) and log returns
* ``fills``       forward, backward and linear-by-position fills
* ``resample``    month calendars, last-value resampling, per-period reducers
* ``stats``       exponentially weighted variance
* ``correlation`` pairwise correlation as blocked matrix products
* ``fx``          rate lookup (same day or as-of) and price conversion
* ``adjust``      split adjustment of price series
* ``frames``      wide (field, ticker) tables to long form
"""
