"""Helpers for building test data and comparing results."""
