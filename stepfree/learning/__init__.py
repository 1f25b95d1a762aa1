"""Violation-type classifier: training data, holdout split, TF-IDF, linear SVMs, scoring, metrics."""
