"""Batch jobs that apply the change feed (inserts, updates and deletes) to stored orders."""
