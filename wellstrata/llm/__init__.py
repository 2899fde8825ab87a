"""Operators that turn a web-scale text corpus into training data for language models.

Nothing else in the library depends on this subpackage. `queries` applies each operator to an input directory.
"""
