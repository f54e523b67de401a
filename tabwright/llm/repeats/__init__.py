"""Substring deduplication: remove passages that appear earlier in a corpus.

``substrings`` finds repeated word spans with block anchors and ``suffixes`` finds repeated byte
spans with suffix arrays. Both process one shard at a time; ``exchange`` combines the shards.
"""
