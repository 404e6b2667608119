"""End-to-end jobs. Each takes a SparkSession and the folder of landed tables.

* ``trade_jobs``     exchange trades: landing, bars, daily summaries, checks, backfill
* ``quote_jobs``     daily equity quotes: landing, upserts, returns, volatility, fills, gaps
* ``cpi_jobs``       CPI releases: monthly CPI, inflation, imputation, real returns
* ``fx_jobs``        reference rates: landing, returns, cross rates, conversion
* ``statement_jobs`` corporate actions and financial statement lines
* ``panel_jobs``     research tables: point-in-time panel, sectors, outliers, vendor comparison
* ``profile_jobs``   history of company attributes
* ``payload_jobs``   vendor API responses: decoding per endpoint and triage

Each ``*_jobs`` module has a sibling ``*_sql`` module stating, in DuckDB SQL over the same
Parquet tables, what its jobs return; the tests compare the two.
"""
