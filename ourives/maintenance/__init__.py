"""Data lake maintenance: inspection, compaction, erasure and retention."""
