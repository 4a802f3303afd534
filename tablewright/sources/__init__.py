"""Readers and writers for table folders, the catalog, object stores and line-based file formats."""
