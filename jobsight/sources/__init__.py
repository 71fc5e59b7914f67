"""Readers for the landed inputs and the posting store, and snapshot folders."""
