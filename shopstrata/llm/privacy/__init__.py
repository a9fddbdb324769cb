"""Detect and redact personally identifiable information (PII), including obfuscated forms."""
