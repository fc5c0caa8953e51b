"""Text-corpus preparation for language-model training: quality rules,
sharding, decontamination, near duplicates, toxicity, packing and web archives."""
