"""Read raw files, and read and write lake tables."""
