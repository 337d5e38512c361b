"""Readers and writers: archives, daily CSV files, landed feeds, templates and stored tables."""
