"""Training-data preparation: filtering, deduplication, mixing and encoding of text corpora."""
