"""Readers for typed tables and for the raw files of a release."""
