"""Distributed statistics and joins for large or skewed inputs."""
