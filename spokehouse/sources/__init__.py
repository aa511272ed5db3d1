"""Readers and writers for landed feed responses, tables, the lake, databases and the serving schema."""
