"""Readers and writers for landing directories, report files, stored tables and report sinks."""
