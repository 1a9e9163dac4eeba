"""Encode text to token ids using a `tokenizers` definition file.

Plain byte-level BPE runs on `tiktoken` with the file's vocabulary, which produces the same ids five times as fast.
Other tokenizer types, and texts with very long character runs that `tiktoken` handles poorly, fall back to `tokenizers`.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in its vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
LONG_RUN_PATTERN = r"\S{500}|[\s\v\x{85}\pZ]{500}"


def load_encoders(path: str) -> tuple[Tokenizer, Encoding | None]:
    """Load a tokenizer with truncation and padding disabled, plus an equivalent `tiktoken` encoder if supported."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    if not _is_plain_byte_bpe(config):
        return tokenizer, None
    non_printable_bytes = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    unicode_to_byte = dict(enumerate(non_printable_bytes, start=256))
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"].items()
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary
        if token not in added_tokens
    }
    return tokenizer, Encoding(
        "byte_bpe",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def encode(
    texts: pa.Array, tokenizer: Tokenizer, fast_encoder: Encoding | None
) -> Iterator[np.ndarray]:
    """Yield the token ids of each full text. No special tokens are added, but any in the text map to their own ids."""
    for text, has_long_run in zip(
        texts.to_pylist(), pc.match_substring_regex(texts, LONG_RUN_PATTERN).to_pylist()
    ):
        if fast_encoder is None or has_long_run:
            yield np.array(
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                np.uint32,
            )
        else:
            yield fast_encoder.encode_to_numpy(text, allowed_special="all")


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check whether the tokenizer uses only standard byte-level pre-tokenization and BPE, with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
    ):
        return False
    extra_options = [config["normalizer"], pre_tokenizer["add_prefix_space"]]
    extra_options += [
        model[name]
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    extra_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if any(extra_options):
        return False
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    return merged_ids == list(range(256, 256 + len(merged_ids)))
