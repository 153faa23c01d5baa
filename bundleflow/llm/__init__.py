"""Training-data preparation: deduplication, filtering, packing and sharding of text corpora."""
