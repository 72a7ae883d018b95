"""Multi-step batch jobs. Each takes DataFrames and an output location, and is safe to rerun."""
