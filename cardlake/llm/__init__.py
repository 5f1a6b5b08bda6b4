"""Text corpus preprocessing for language model training: filtering, mixing and tokenization."""
