"""Structured Streaming jobs whose outputs stay correct across restarts, replays and late data."""
