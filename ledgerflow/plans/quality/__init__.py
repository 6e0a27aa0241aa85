"""Data quality checks for delivered files, feed records and stored facts."""
