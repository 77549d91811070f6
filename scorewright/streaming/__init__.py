"""Structured Streaming jobs: the live leaderboard, streaming ingest and landed-file streams."""
