"""Vocabulary-agnostic DataFrame operators for tables and graphs."""
