"""Ratings, predictions, settlement and model evaluation."""
