"""Column expressions for timestamps, JSON values, station metrics and geometry."""
