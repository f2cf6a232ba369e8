"""Streaming jobs that incrementally update saved tables as lab results arrive."""
