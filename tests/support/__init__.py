"""Shared test helpers: synthetic tables, pure-Python reference models and assertions."""
