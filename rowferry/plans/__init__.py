"""Extract planning: profile the key distribution and choose the key ranges to read."""
