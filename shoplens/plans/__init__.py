"""Whole-table jobs: reports over the stored feeds and writers of stored tables."""
