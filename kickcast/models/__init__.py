"""Fitted ratings and machine learning models."""
