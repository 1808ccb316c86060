"""Structured Streaming loads of arriving survey deliveries."""
