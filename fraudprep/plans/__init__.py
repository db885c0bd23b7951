"""Data preparation steps and jobs, implemented as functions of DataFrames and paths."""
