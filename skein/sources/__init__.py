"""Readers for the archive's tables and the item downloader."""
