"""Brute-force Python reference implementations for results SQL cannot express. They share no code with the library."""
