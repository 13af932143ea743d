"""Load raw 5v5 match documents into a star schema and analyse it with Spark."""
