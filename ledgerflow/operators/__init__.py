"""Reusable DataFrame operators, generic over the declared tables."""
