"""Predefined queries. Each takes a SparkSession and the input data directory and returns a DataFrame.

Queries that run a job write its outputs to a new directory under ``spark.checkpoint.dir``. Call the job in
``hexloom.jobs`` or ``hexloom.streaming`` directly to choose the output paths.
"""
