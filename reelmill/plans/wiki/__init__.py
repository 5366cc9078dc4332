"""Filtering, normalisation and type conversion of scraped wiki infoboxes."""
