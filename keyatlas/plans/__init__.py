"""Batch jobs that chain the operators and persist their results to tables."""
