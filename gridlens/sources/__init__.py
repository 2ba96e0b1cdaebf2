"""Readers and writers: tables, vendor exports, run logs and broker messages."""
