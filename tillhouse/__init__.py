"""Tillhouse: a Spark warehouse for the point-of-sale data of a chain of outlets."""
