"""Readers and writers: captured responses and pages in, result tables out."""
