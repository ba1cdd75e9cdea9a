"""Reusable DataFrame operators: newest row per key, sorted sets, batching and profiles."""
