"""Structured Streaming ingest of the order log and a live campaign monitor."""
