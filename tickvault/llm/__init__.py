"""Training-corpus operators: rendering, token counts, sharding, filtering, deduplication, packing."""
