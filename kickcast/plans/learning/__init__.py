"""Fitted ratings and trained models."""
