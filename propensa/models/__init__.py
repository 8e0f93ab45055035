"""Persistence, scoring, training and inspection for the boosted-tree propensity model."""
