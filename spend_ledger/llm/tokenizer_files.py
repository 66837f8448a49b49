"""Locate and load tokenizer vocabulary files."""

import os

from pyspark.sql import SparkSession

from spend_ledger.session import hadoop_path

# Vocabularies are broadcast, so their size is capped.
MAX_FILE_BYTES = 64 << 20


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the local directory in ``TOKENIZER_DIR``."""
    if directory:
        return f"{directory}/{file_name}"
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the folder that holds {file_name}, or name it in TOKENIZER_DIR."
        )
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{file_name}"


def load_tokenizer_file(spark: SparkSession, uri: str) -> bytes:
    """Read a vocabulary file on the driver from any file system Spark supports. Executors do not need access to it."""
    fs, path = hadoop_path(spark, uri)
    if fs.getFileStatus(path).getLen() > MAX_FILE_BYTES:
        raise ValueError(
            f"{uri} is too large for a vocabulary: over {MAX_FILE_BYTES} bytes."
        )
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
