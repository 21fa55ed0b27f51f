"""Column expressions: key derivation, URL parsing, text cleaning and labels."""
