"""Readers and writers for files, sockets, message brokers and relational databases."""
