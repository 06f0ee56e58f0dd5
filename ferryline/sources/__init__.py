"""Readers and writers for declared tables, the warehouse, exports, directories and unit lists."""
