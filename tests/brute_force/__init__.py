"""Brute-force Python reference implementations, written independently to verify the library."""
