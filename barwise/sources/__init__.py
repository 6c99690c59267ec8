"""Readers and writers: landed tables, the bars table store, CSV layouts."""
