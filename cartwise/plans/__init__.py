"""Composed jobs: the quality report and gate, audits, the daily batch and the
query entry points that read the feeds from a folder."""
