"""Readers and writers: landing files, report tables, JDBC and the daily layout."""
