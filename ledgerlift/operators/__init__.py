"""DataFrame operators: header cleaning, lookups, connected components, set similarity."""
