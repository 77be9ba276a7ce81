"""Dashboard datasets, exposed as DataFrames over the stored marts."""
