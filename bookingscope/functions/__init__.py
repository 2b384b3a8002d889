"""Column-level helpers: JSON text, timestamps, weeks, ratios and labels."""
