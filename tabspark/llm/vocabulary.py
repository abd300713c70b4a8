"""Encoders of the public byte-level vocabularies of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import lru_cache

from tabspark.llm.pretokens import TextEncoder

# Each byte has a printable character in these files: itself where it is printable, else the next one from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
_SEPARATOR = b"\xff"  # never part of UTF-8


def read_vocabulary(path: str) -> str:
    """The tokenizer file's JSON, read where the job starts; tasks get it from a broadcast of this fixed size."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_settings(vocabulary: str) -> dict:
    """A tokenizer file without its model, which comes last and is too large to parse for a few settings."""
    return json.loads(vocabulary[: vocabulary.index('"model"')].rstrip().rstrip(",") + "}")


def split_style(config: dict) -> tuple[bool, bool]:
    """(white space is kept, text is lower-cased) of a tokenizer file's own splitting rule."""
    split = config["pre_tokenizer"]
    if split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not config["normalizer"]:
        return True, False
    if split["type"] == "Sequence" and [s["type"] for s in split["pretokenizers"]] == ["Split", "ByteLevel"] and config["normalizer"]:
        return False, True
    raise ValueError("this tokenizer file splits texts in a way that is not supported")


@lru_cache(maxsize=2)
def library_encoder(vocabulary: str) -> TextEncoder:
    """Encode as the ``tokenizers`` library does, without adding special tokens."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model, config = tokenizer.model, read_settings(vocabulary)

    def pieces(texts: list[str]) -> list[list[int]]:
        joined = _SEPARATOR.join(map(str.encode, texts)).decode("latin-1").translate(BYTE_CHARS)
        return [[t.id for t in model.tokenize(x)] for x in joined.split(chr(BYTE_CHARS[_SEPARATOR[0]]))]

    keep_space, lower = split_style(config)
    markers = [t["content"] for t in config["added_tokens"]]
    return TextEncoder(pieces, lambda text: tokenizer.encode(text, add_special_tokens=False).ids, markers, keep_space, lower)
