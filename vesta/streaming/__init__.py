"""The raw transaction topic: decoding, dead letters, dedup, enrichment, windows."""
