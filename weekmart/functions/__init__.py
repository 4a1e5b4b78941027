"""Column expressions for weeks, timestamps, flags, JSON and passback parameters."""
