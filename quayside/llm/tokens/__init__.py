"""Byte-pair encoding (BPE) tokenizers that read public vocabulary files."""
