"""Decoders from raw file and response tables to typed tables."""
