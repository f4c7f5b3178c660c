"""Text tokenization and detokenization built on the ``tokenizers`` library."""
