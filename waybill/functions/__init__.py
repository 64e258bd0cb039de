"""Column functions for JSON strings, message outlines and timestamps."""
