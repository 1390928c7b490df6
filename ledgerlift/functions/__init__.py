"""Column-level rules: code normalisation, identifiers, upsert keys, address wrap."""
