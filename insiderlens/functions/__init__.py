"""Reusable column expressions and a single-page HTML parser."""
