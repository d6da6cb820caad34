"""Preprocessing: id mappings, category encoding, derived attributes, segments and time splits."""
