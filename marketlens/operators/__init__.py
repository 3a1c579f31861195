"""Reusable table operators: ranking, encoding, sampling, profiling, statistics."""
