"""Structured Streaming jobs that keep tables up to date as exports, snapshots and scores arrive."""
