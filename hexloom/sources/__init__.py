"""Readers and writers for input tables, CSV, parameter files and incrementally updated tables."""
