"""Test helpers: synthetic data, a row-by-row reference loader and comparison utilities."""
