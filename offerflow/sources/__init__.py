"""Readers and writers: raw tables, file manifests, partitioned stores."""
