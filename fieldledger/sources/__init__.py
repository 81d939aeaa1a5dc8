"""Readers for input tables and delivered files, and writers for shared cluster storage."""
