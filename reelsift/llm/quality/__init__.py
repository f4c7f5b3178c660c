"""Model-based filtering of low-quality documents."""
