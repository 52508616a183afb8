"""Data sources and sinks: datasets, landing directories, stored tables and the quote service."""
