"""Labelled metric series: loading, relabelling, rates, gauges and the dashboard panels."""
