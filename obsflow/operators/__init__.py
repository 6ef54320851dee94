"""operators of obsflow."""
