"""Staging, dimensions, the odds fact table and full warehouse builds."""
