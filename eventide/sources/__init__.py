"""Readers and decoders: tables, topic-shaped feeds, text files and inline rows."""
