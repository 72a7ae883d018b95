"""Native column expressions that never raise on malformed input and are independent of the session time zone."""
