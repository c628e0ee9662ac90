"""Batch jobs that take input paths and publish their results under an output path."""
