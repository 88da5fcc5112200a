"""Named jobs: each reads a folder of study tables and returns a DataFrame."""
