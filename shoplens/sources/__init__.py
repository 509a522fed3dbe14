"""Readers and writers: feed tables, text log files, record folders and topics."""
