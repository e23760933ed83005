"""Readers and writers for the raw logger, survey, feed and corpus files."""
