"""Batch jobs that read and validate inputs, write outputs and return DataFrames backed by the written files."""
