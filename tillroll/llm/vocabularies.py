"""Where the files of public tokenizers lie."""

from __future__ import annotations

import os


def vocabulary_file(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("set TOKENIZER_DIR to the folder with the tokenizer files, or pass a path")
    return os.path.join(folder, name)
