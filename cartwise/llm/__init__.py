"""Training-data preparation: filtering, deduplication, mixing, archiving and packing of text corpora."""
