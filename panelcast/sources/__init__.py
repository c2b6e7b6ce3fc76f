"""Readers of the landed feeds and writers of the tables the jobs publish."""
