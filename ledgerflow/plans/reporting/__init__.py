"""The monthly USD summary and its downstream reports."""
