"""PII detection and masking using patterns and a skip-chain random field."""
