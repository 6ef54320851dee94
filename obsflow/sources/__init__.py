"""sources of obsflow."""
