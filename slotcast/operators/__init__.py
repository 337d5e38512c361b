"""DataFrame transformations. Each processes all airports in a single query plan."""
