"""Test helpers, including pure-Python reference implementations of the library's Spark logic."""
