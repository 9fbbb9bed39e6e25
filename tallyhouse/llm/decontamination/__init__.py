"""Detection of benchmark contamination in a corpus, by exact or approximate match."""
