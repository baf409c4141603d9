"""Readers and writers for tables, text files, sockets and broker topics."""
