"""Readers and writers: the landed-answer log, raw tables, lookup and models."""
