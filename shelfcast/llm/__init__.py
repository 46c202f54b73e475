"""Text corpus preparation for LLM training: filtering, deduplication, privacy, search and sequence packing."""
