"""Batch jobs that read sources, apply operators and publish to a warehouse."""
