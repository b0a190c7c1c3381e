"""Landed tables, payload decoders, bronze loads and table I/O."""
