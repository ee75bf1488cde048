"""Column expressions for text, timestamps, contact details, geometry, location arrays and HTML."""
