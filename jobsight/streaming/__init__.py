"""Structured Streaming jobs that apply landed responses and crawl fetches to the store."""
