"""Text preprocessing for language model training: filtering, deduplication, search and packing."""
