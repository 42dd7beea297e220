"""Input file readers and result storage."""
