"""Batch jobs that apply the transformations in ``plans`` and perform all writes."""
