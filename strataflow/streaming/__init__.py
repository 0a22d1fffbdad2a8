"""Structured Streaming jobs that keep tables and estimates current as data arrives."""
