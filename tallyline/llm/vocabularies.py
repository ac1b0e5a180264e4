"""Locate and read tokenizer vocabulary files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_BYTES = 32 << 20


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` in the ``TOKENIZER_DIR`` directory.

    The file is read on the driver and then sent to every executor, so its size is limited.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Give the path of a vocabulary, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    file = Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    if file.stat().st_size > MAX_BYTES:
        raise ValueError(f"{file} is too large to be a vocabulary.")
    return file.read_bytes()
