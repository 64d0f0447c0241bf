"""Daily price bars: ingestion, latest-version upserts and reports.

A bar is keyed by symbol and trade date, and versioned by its load or fetch timestamp. Version ties
are broken by the highest open, high, low, close and volume, in that order, so results do not
depend on input row order.
"""
