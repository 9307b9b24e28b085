"""Batch jobs that read feeds, apply the operators and commit the results."""
