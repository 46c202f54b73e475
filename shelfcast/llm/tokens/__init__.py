"""Tokenise text and pack the token ids into training sequences."""
