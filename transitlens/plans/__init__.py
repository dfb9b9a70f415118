"""Jobs: each reads the stored feed tables from a folder and returns a result DataFrame."""
