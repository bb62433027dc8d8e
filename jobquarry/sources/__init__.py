"""Readers and writers for the tables, logs, archives and reports that the jobs maintain."""
