"""Operators for load-test runs: measurement files, status snapshots, load metrics and comparisons."""
