"""Load files into database tables."""
