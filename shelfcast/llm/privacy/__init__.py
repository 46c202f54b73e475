"""Keyed pseudonymization of personal data (PII)."""
