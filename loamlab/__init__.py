"""Spark jobs that turn a soil laboratory's raw sheets into analysis-ready tables."""
