"""Supported output formats and the options required for lossless round trips."""

# Text formats preserve microseconds, leading and trailing whitespace, and line breaks. In CSV a
# null is written as an empty field and an empty string as a pair of quotes.
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]",
}
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_TIMESTAMP_OPTIONS,
    },
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}
MAX_ROWS_PER_COMPRESSED_FILE = 1_000_000


def get_format_options(file_format: str) -> dict[str, str]:
    """Return the read and write options for a format. Raise ``ValueError`` if it is unsupported."""
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"Unsupported format {file_format!r}; use one of {list(FORMAT_OPTIONS)}."
        )
    return dict(FORMAT_OPTIONS[file_format])


def get_compression_options(file_format: str, codec: str) -> dict[str, str]:
    """Return the options to compress a text format with a Spark codec. Parquet uses its own.

    Gzip files are not splittable, so the number of rows per compressed file is capped.
    """
    if file_format == "parquet" or codec == "none":
        return {}
    return {
        "compression": codec,
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": str(MAX_ROWS_PER_COMPRESSED_FILE),
    }
