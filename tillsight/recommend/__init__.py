"""Recommenders: association rules, text similarity, collaborative filtering and matrix factorisation."""
