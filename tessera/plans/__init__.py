"""The named jobs. Each takes a session and a data folder (or DataFrames)
and returns a lazy DataFrame."""
