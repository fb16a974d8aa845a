"""DataFrame transformations that build the daily tables, forecasts, marts and reports."""
