"""Readers and writers of the click log and the tables derived from it."""
