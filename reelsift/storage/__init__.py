"""Storage for small files, scratch tables, versioned outputs and saved models."""
