"""Batch jobs that chain operators on input DataFrames and write to an output directory."""
