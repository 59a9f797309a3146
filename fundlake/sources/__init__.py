"""Readers and writers: raw input tables, landing zones and lake storage."""
