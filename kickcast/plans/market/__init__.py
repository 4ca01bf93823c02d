"""Bookmaker odds and their comparison with model predictions."""
