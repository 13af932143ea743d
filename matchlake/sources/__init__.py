"""Readers for raw payloads and stored tables, and shared storage utilities."""
