"""streaming of obsflow."""
