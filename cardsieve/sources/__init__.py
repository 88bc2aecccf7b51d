"""Readers and decoders for the input tables, CSV deliveries and JSON message topic."""
