"""Read-only reports over usage records, user summaries and predictions."""
