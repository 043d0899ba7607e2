"""Batch jobs that apply operators to a site's tables for a given run timestamp."""
