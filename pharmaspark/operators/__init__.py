"""Reusable distributed operators: histograms, block correlation, PCA, clustering, merges."""
