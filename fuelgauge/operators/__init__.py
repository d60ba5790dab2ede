"""Operators: functions from DataFrames to DataFrames that chain with ``df.transform``."""
