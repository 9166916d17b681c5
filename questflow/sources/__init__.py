"""Readers and writers: raw text dumps, prediction files, cohort lists, feature matrices, models."""
