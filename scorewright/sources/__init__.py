"""Readers for the game-score inputs and writers for the job outputs."""
