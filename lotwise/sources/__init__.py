"""Explicit schemas, input table readers, and outputs that are replaced atomically."""
