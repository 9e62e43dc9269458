"""Readers and writers: table folders, broker topics, the hotel catalog and positions."""
