"""Synthetic data and brute-force reference implementations shared across tests."""
