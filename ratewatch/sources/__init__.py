"""Readers and writers: the log and alert topics, policy files and output folders."""
