"""Readers for incident feeds and raw CSV text, and the staging sink."""
