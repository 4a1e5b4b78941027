"""Structured Streaming jobs. Results are independent of arrival order, batch boundaries and restarts."""
