"""Ingestion of landed pages, payloads, scrapes and uploads."""
