"""Nearest-neighbour joins by Euclidean distance.

``cells`` and ``space`` partition the vector space into balanced cells, ``points`` joins distinct
points per cell, and ``rows`` expands the result to neighbour lists for tables with duplicate vectors.
"""
