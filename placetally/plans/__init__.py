"""Batch re-expressions of streaming rules, for auditing a stream's figures."""
