"""Data sources and sinks: typed tables, text files and table stores."""
