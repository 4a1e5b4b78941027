"""Domain-independent operators for tables, row changes, sequences and graphs."""
