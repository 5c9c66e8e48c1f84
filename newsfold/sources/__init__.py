"""Readers and writers: input tables, the archive of JSON documents, the store."""
