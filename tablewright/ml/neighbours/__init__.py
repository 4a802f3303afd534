"""Nearest-neighbour search without a cross join, plus k-NN classification and oversampling built on it."""
