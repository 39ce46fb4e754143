"""Readers and writers: topics, point tables, quarantine and text exports."""
