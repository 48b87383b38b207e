"""Batch jobs that compose the operators, publish their output and write reports."""
