"""Readers for the landing tree and the stored tables."""
