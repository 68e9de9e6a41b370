"""Preprocessing, boosted-tree models, cross-validation, hyperparameter search and model explanations."""
