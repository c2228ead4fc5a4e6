"""Batch jobs that read and write storage paths: audits, loads and maintenance of saved filters."""
