"""Text corpus preparation for LLM training: filter, deduplicate, sanitise, mix, pack and store."""
