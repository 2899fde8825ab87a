"""Tests for the LLM training data preparation operators."""
