"""Structured Streaming over the landed-answer log: upserts and crawl monitoring."""
