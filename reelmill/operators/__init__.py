"""Domain-agnostic DataFrame transformations. Keys, patterns and limits are passed as arguments."""
