"""Batch jobs that read stored relations and publish new ones."""
