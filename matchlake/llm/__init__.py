"""Preparation of text corpora for training language models: scoring, deduplication,
decontamination, extraction, sharding, packing and nearest-neighbour search."""
