"""The silver and gold layers, and the end-to-end pipeline from landing files to gold."""
