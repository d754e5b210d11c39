"""Readers and writers: the table store, text files, and the formats that collectors send."""
