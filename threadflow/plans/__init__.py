"""DataFrame transformations from raw dumps in the landing zone to the gold layer."""
