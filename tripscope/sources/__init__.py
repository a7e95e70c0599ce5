"""Readers and writers for trip tables, landed stream files and the trip topic."""
