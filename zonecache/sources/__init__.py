"""Readers and writers: Parquet tables, headered CSV bound by name, metric logs, result stores."""
