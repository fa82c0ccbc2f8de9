"""Readers for the landing tables and the feeds' JSON response bodies."""
