"""tidemark: market-data preparation on Spark.

Turns landed exchange trades, vendor downloads and reference-rate files into typed tables, and
computes returns, resampled series, realized volatility, gap fills, currency conversion and
time, tick, volume and dollar bars. Every operator is a plain ``DataFrame -> DataFrame``
function that handles many instruments in one job, so it composes with ``df.transform``.
"""

__version__ = "0.1.0"
