"""Build the movies table by matching and reconciling the wiki and catalog sources, and report on the result."""
