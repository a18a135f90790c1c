"""Readers and writers: raw logs, stored request days and CSV result files."""
