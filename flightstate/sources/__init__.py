"""Data sources: stored tables, data lake directories, message topics and historical replays."""
