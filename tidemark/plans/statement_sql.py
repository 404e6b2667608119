"""Reference SQL (DuckDB dialect) for the corporate-action and statement jobs."""

CORPORATE_ACTIONS_SQL = """
SELECT DISTINCT symbol, date, dividends, stock_splits FROM corp_actions WHERE dividends <> 0 OR stock_splits <> 0
"""

FINANCIAL_STATEMENTS_SQL = "SELECT DISTINCT symbol, freq, period_end, item, value, currency FROM statement_lines"

EARNINGS_SUMMARY_SQL = """
SELECT symbol, freq, period_end,
  max(value) FILTER (WHERE item = 'Total Revenue') AS revenue,
  max(value) FILTER (WHERE item = 'Net Income') AS earnings
FROM (SELECT DISTINCT * FROM statement_lines) GROUP BY 1, 2, 3
"""
