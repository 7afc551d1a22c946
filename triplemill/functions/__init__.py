"""Column expressions for text, IRIs, RDF terms and XML Schema values."""
