"""Keeping click-derived tables current as click files and late deliveries
arrive, with exactly-once results across stops and restarts."""
