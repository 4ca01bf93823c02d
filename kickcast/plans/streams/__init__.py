"""Streaming queries, run by replaying stored tables until every row is processed."""
