"""Readers and writers: input tables, the comment and catalog store, databases and exports."""
