"""Readers for the declared sources and crash-safe table writers."""
