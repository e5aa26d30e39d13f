"""Load tokenizer files and split texts at boundaries that no token can span."""

import json
import os

import numpy as np
import pyarrow as pa

from reelmill.llm.arrays import binary_array, to_byte_buffer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Tokenizer output can take up to 100x the memory of the input text, so encode in small batches.
ENCODE_BATCH_BYTES = 128 << 10


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    return os.path.join(folder, name)


def load_json_tokenizer(content: bytes):
    """Load a tokenizer without truncation or padding, single-threaded by default since a task has one core."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_plain_byte_level(content: bytes) -> bool:
    """Return whether a tokenizer is byte-level BPE with the default pre-tokenizer regex and no normalization."""
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_are_plain = not any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in config["added_tokens"]
    )
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and added_tokens_are_plain
    )


def split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning a flat binary array and each text's offset into it.

    A text is split before each space that follows a visible character and is not its last character,
    so every piece except the first starts with a space. Only characters known not to be whitespace
    count as visible: printable ASCII and U+00C0 to U+07FF. A null or empty text has no pieces.
    """
    data, offsets = to_byte_buffer(texts)
    spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    prev_byte = data[spaces - 1]
    lead_byte = data[np.maximum(spaces - 2, 0)]
    follows_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[spaces[follows_visible]] = True
    is_start[offsets[offsets > 0] - 1] = False
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return binary_array(data, starts), np.searchsorted(starts, offsets)
