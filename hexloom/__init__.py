"""Hexloom builds features for hexagonal grid cells from device pings, addresses, census counts and
prices, and predicts each cell's cost of living with an ensemble of boosted trees."""

__version__ = "0.1.0"
