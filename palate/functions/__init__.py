"""Column expressions: parsing, text normalisation, stemming and hashing."""
