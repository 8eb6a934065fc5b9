"""Encode text as token IDs using a tokenizer file in the ``tokenizers`` library's JSON format."""

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A byte-level token never spans a non-whitespace character and the whitespace that follows it.
_TOKEN_BOUNDARY = re.compile(r"\S(?=[ \r\n])")
_PART_CHARACTERS = 1 << 16
_LONG_RUN = 1_000
# Without a special token, tiktoken matches the empty string at every byte, which doubles its runtime.
# This placeholder is never in the allowed set, so any occurrence is encoded as ordinary text.
_DUMMY_SPECIAL_TOKEN = "<|idle|>"


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[str], np.ndarray]:
    """Return an executor-side encoder equivalent to ``tokenizers`` with ``add_special_tokens=False``.

    The vocabulary is loaded on the driver and broadcast, so executors do not need the file. A plain
    byte-level vocabulary is also loaded into ``tiktoken``, which produces the same IDs much faster.
    It is bypassed for texts with added tokens, and for very long whitespace or non-whitespace runs,
    on which it is slow. With such a vocabulary, long texts are chunked to bound memory in both libraries.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    added_tokens = [token["content"] for token in config["added_tokens"]]
    tokenizer_bc, tiktoken_bc = spark.sparkContext.broadcast(tokenizer), None
    if ranks := _byte_ranks(config):
        special = {_DUMMY_SPECIAL_TOKEN: max(ranks.values()) + 1}
        encoding = tiktoken.Encoding(
            "bytes",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        tiktoken_bc = spark.sparkContext.broadcast(encoding)

    def encode_part(text: str) -> np.ndarray:
        windows = (
            text[end - _LONG_RUN : end]
            for end in range(_LONG_RUN, len(text), _LONG_RUN)
        )
        has_long_run = not all(map(_TOKEN_BOUNDARY.search, windows))
        if (
            tiktoken_bc is None
            or has_long_run
            or any(token in text for token in added_tokens)
        ):
            return np.array(
                tokenizer_bc.value.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return tiktoken_bc.value.encode_to_numpy(text, disallowed_special=())

    def encode(text: str) -> np.ndarray:
        return (
            encode_part(text)
            if tiktoken_bc is None
            else np.concatenate([encode_part(p) for p in _parts(text)])
        )

    return encode


def _parts(text: str) -> Iterator[str]:
    start = 0
    while boundary := _TOKEN_BOUNDARY.search(text, start + _PART_CHARACTERS):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs, or return None unless the tokenizer is plain byte-level BPE with merges in ID order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ):
        return None
    unsupported_options = (
        model["dropout"],
        model["continuing_subword_prefix"],
        model["end_of_word_suffix"],
    )
    if (
        config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(unsupported_options)
    ):
        return None
    if any(
        token["rstrip"] or _TOKEN_BOUNDARY.search(token["content"])
        for token in config["added_tokens"]
    ):
        return None
    # Vocabularies store printable non-space bytes as themselves and remap the rest to U+0100 onwards.
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
