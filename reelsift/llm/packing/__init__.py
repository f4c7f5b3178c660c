"""Pack tokenized documents into fixed-length sequences."""
