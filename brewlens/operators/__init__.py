"""The analyses: each takes sales (or member) rows and returns a DataFrame."""
