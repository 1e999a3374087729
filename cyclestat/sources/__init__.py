"""Readers and writers: input tables, CSV files, binary weather records, text, keyed stores."""
