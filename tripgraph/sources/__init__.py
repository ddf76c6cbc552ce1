"""Readers: the stored tables of a data folder and the raw file formats."""
