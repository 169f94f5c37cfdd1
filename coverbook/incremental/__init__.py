"""Incremental loads that merge new data into stored tables instead of running a full refresh."""
