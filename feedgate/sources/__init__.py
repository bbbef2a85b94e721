"""Reading the input tables, staging the feed and storing published tables."""
