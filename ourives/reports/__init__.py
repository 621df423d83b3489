"""Sales, customer and support reports over clean data."""
