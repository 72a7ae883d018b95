"""Access logs: parsing, rollups, latency, routes, traffic, audits and request records."""
