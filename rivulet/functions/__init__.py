"""Native column functions: splitting, tokenizing, string hashing and strict JSON checks."""
