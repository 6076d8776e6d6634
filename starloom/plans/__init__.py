"""Pipelines: entity loads, the resumable warehouse load, incremental merges of staged
files and reports over the loaded warehouse."""
