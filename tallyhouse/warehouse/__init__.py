"""Load, save and safely modify catalog tables."""
