"""Supervised learning, model validation, hyperparameter tuning, model persistence and clustering."""
