"""Readers over landing folders (stream and batch), the file inventory, the
schema registry and schema inference."""
