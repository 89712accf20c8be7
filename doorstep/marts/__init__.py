"""The dimensions and facts of the star schema, built in full or incrementally."""
