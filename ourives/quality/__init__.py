"""Data quality audits for bronze inputs, rows rejected by cleaning and gold outputs."""
