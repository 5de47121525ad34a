"""Jobs: each reads the landed tables from a folder and returns a result DataFrame."""
