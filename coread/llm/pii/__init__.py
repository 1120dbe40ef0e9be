"""PII detection and redaction using strict patterns, plus a semi-Markov model for cases they miss."""
