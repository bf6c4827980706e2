"""Readers with declared schemas, and the jobs that land and validate input."""
