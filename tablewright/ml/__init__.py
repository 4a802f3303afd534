"""Tabular machine learning: preprocessing, classifiers, ensembles, tuning and metrics."""
