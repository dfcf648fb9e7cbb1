"""Column functions for images, histograms, hashes and file names."""
