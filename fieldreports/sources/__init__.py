"""Readers and writers: declared schemas, table loading, roster exports, sinks."""
