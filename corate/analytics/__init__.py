"""Data profiling, threshold tuning, model evaluation, pattern mining and abuse detection."""
