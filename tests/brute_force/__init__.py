"""Brute-force reference implementations of everything the library computes. They share no code with the library."""
