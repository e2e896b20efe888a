"""DataFrame transformations, grouped by the grain they work on."""
