"""Column expressions for parsing packet cells, file paths and trace ids."""
