"""Readers of the delivered tables and decoders of stored payloads."""
