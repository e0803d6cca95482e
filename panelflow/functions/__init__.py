"""Column-level functions: time text, id keys, JSON payload codec."""
