"""Whole jobs over a folder of tables or of files, composed from sources and operators."""
