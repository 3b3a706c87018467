"""Dashboard reports built from the loaded tables."""
