"""functions of obsflow."""
