"""Readers for raw tables and delivered files, and writers for results."""
