"""Analytics for finance, network and support teams. Functions take DataFrames of validated rows.

Window functions here run over the months or days of a single key, so partition sizes are bounded
by the date range.
"""
