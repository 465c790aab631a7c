"""End-to-end workflows built from operators: recommendation, staged runs and table maintenance."""
