"""Core warehouse logic: feed loads, the daily run, the summary and the report."""
