"""The jobs once more, as plain loops over lists of dicts. Only table declarations are shared."""
