"""plans of obsflow."""
