"""Readers for the input tables and streams. Every input uses a declared schema instead of schema inference."""
