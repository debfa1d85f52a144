"""Readers for input tables and files, and crash-safe writers for results."""
