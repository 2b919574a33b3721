"""Column-level functions: paths, run names and feature vectors."""

from pomona.functions import paths, vectors

__all__ = ["paths", "vectors"]
