"""Schema definitions and I/O for the log table, topics, databases and published results."""
