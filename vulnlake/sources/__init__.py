"""Readers for the lake's raw inputs: landed tables, release archives,
catalog XML, script and upload requests, and JSON code datasets."""
