"""Cross-validated demand models, fitted for every hotel and fold at once."""
