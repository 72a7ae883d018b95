"""Batch implementation of the contact book service's API over DataFrames of calls."""
