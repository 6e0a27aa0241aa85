"""A PySpark finance warehouse for online gaming that validates feeds and produces exact USD reports."""
