"""PII detection and masking with regex patterns and a character-level BiLSTM-CRF tagger."""
