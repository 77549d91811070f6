"""Queries over the game-score tables: each takes (spark, folder) and returns a DataFrame."""
