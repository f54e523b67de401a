"""Neighbour-preserving 2D embeddings (t-SNE and UMAP) and their evaluation.

``methods`` holds the algorithm-specific logic, ``graph`` builds the weighted neighbour graph,
``layout`` optimises the node positions, and ``trustworthiness`` scores the embedding.
"""
