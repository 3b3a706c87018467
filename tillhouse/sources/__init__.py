"""Data sources: the live API, landed responses, table exports and databases."""
