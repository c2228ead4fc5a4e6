"""Readers and writers for text files, filter files, versioned tables and quarantined rows."""
