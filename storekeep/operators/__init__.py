"""DataFrame transformations that do not read tables or write output."""
