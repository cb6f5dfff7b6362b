"""Readers and writers: yearly extracts, CSV folders and saved models."""

from curbside.sources.csv import read_csv, write_csv, write_single_csv
from curbside.sources.extracts import read_extract, read_extracts

__all__ = [
    "read_csv",
    "read_extract",
    "read_extracts",
    "write_csv",
    "write_single_csv",
]
