"""Statistical models built on the fact tables.

Spark always aggregates records first into time series whose length is bounded by the date range.
Fitting is distributed across those series; only parameters and their statistics are collected.
"""
