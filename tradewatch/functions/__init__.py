"""Column expressions: message decoding, encoding, labels and line protocol."""
