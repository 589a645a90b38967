"""Streaming and batch jobs over account transactions."""
