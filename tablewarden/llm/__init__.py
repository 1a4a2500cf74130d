"""Text corpus preparation for language-model training: reading, filtering, deduplication, scoring and tokenization."""
