"""Feature extraction for the secret tagger: token shape, surrounding context and document class."""

import string

import numpy as np

from flightstate.llm.tokens import DIGIT, LOWER, SYMBOL, UPPER, WORD, Tokens

# Keywords that indicate a credential, keywords that indicate a non-secret value, and well-known key prefixes.
SECRET_WORDS = "apikey auth authorization basic bearer credential credentials key pass passphrase passwd password pwd"
SECRET_WORDS += " secret token"
NON_SECRET_WORDS = "build checksum commit com etag hash http https id md5 order org sha1 sha256 user uuid version www"
KEY_PREFIXES = "gho ghp ghs glpat hf live npm pypi rk sg sk test xoxb xoxp"
VOCABULARY = (
    *SECRET_WORDS.split(),
    *NON_SECRET_WORDS.split(),
    *KEY_PREFIXES.split(),
    *string.punctuation,
)
# A *run* is a sequence of tokens not separated by whitespace or any of these delimiters.
DELIMITERS = "\"'`,;:=@&?|()[]{}<>"

_VOCAB_HASHES = Tokens.of(list(VOCABULARY)).hashes
_HASH_SORT_ORDER = np.argsort(_VOCAB_HASHES)
_LENGTH_CLASS = np.searchsorted(
    (2, 4, 7, 11, 15, 19, 23, 31, 40), np.arange(64)
).astype(np.int32)
NUM_LENGTH_CLASSES = int(_LENGTH_CLASS[-1]) + 1
NUM_SHAPES = (WORD + 1) * NUM_LENGTH_CLASSES
NUM_TOKEN_IDS = len(VOCABULARY) + NUM_SHAPES + 1
PAD_TOKEN_ID = NUM_TOKEN_IDS - 1
_CHAR_TRANSITION_CLASS = np.searchsorted((0, 1, 2, 4, 7, 12), np.arange(16)).astype(
    np.int32
)
NUM_CHAR_TRANSITION_CLASSES = int(_CHAR_TRANSITION_CLASS[-1]) + 1
_IS_DELIMITER = np.isin(
    np.arange(NUM_TOKEN_IDS), [VOCABULARY.index(symbol) for symbol in DELIMITERS]
)
_IS_ASSIGNMENT_OPERATOR = np.isin(
    np.arange(NUM_TOKEN_IDS), [VOCABULARY.index(symbol) for symbol in ":="]
)
CONTEXT_OFFSETS = (-3, -2, -1, 1, 2)
RATIO_BOUNDARIES = (0.02, 0.2, 0.4)
NUM_DOCUMENT_CLASSES = 2 * (len(RATIO_BOUNDARIES) + 1) ** 2


def extract_token_features(tokens: Tokens) -> tuple[np.ndarray, int]:
    """Return a matrix of feature IDs with shape (templates, tokens), and the size of the feature space."""
    num_tokens = len(tokens.start)
    lengths = tokens.end - tokens.start
    kinds = (tokens.kinds & WORD).astype(np.int32)
    length_class = _LENGTH_CLASS.take(lengths, mode="clip")
    transitions = _count_char_transitions(tokens)
    # A token's ID is its vocabulary index. Out-of-vocabulary tokens fall back to an ID for their shape.
    vocab_idx = _HASH_SORT_ORDER.take(
        np.searchsorted(_VOCAB_HASHES[_HASH_SORT_ORDER], tokens.hashes), mode="clip"
    )
    token_ids = np.where(
        _VOCAB_HASHES[vocab_idx] == tokens.hashes,
        vocab_idx,
        len(VOCABULARY) + kinds * NUM_LENGTH_CLASSES + length_class,
    )
    no_space_before = tokens.characters[tokens.start - 1] > 0
    no_space_after = tokens.characters[tokens.end] > 0

    # Pad around each text so that context lookups never cross a text boundary.
    padding = max(map(abs, CONTEXT_OFFSETS))
    positions = np.arange(num_tokens) + padding * (tokens.text + 1)
    padded_ids = np.full(
        num_tokens + padding * len(tokens.bounds), PAD_TOKEN_ID, np.int32
    )
    padded_ids[positions] = token_ids

    is_delimiter = _IS_DELIMITER[token_ids]
    is_run_start = ~no_space_before | is_delimiter | np.roll(is_delimiter, 1)
    run_first = np.flatnonzero(is_run_start)
    run_last = np.append(run_first[1:], num_tokens)[: len(run_first)] - 1
    run_ids = np.cumsum(is_run_start) - 1
    run_length_class = _LENGTH_CLASS.take(
        tokens.end[run_last] - tokens.start[run_first], mode="clip"
    )
    run_templates = [
        (
            np.bitwise_or.reduceat(kinds, run_first) * NUM_LENGTH_CLASSES
            + run_length_class,
            NUM_SHAPES,
        ),
        (
            _CHAR_TRANSITION_CLASS.take(
                np.add.reduceat(transitions, run_first), mode="clip"
            )
            * NUM_LENGTH_CLASSES
            + run_length_class,
            NUM_CHAR_TRANSITION_CLASSES * NUM_LENGTH_CLASSES,
        ),
        (
            np.where(run_last > run_first, token_ids[run_first], PAD_TOKEN_ID),
            NUM_TOKEN_IDS,
        ),
        (padded_ids[positions[run_last] + 1], NUM_TOKEN_IDS),
        (_find_preceding_key(padded_ids, positions[run_first]), 2 * NUM_TOKEN_IDS),
    ]
    templates = [
        (token_ids * 4 + no_space_before * 2 + no_space_after, 4 * NUM_TOKEN_IDS),
        (
            _CHAR_TRANSITION_CLASS.take(transitions, mode="clip") * NUM_LENGTH_CLASSES
            + length_class,
            NUM_CHAR_TRANSITION_CLASSES * NUM_LENGTH_CLASSES,
        ),
        *(
            (padded_ids[positions + offset], NUM_TOKEN_IDS)
            for offset in CONTEXT_OFFSETS
        ),
        *(
            ((2 * values).astype(np.int32)[run_ids] + is_run_start, 2 * size)
            for values, size in run_templates
        ),
        (
            _classify_documents(tokens, token_ids)[tokens.text] * 2 + (transitions > 1),
            2 * NUM_DOCUMENT_CLASSES,
        ),
    ]
    features, offset = np.empty((len(templates), num_tokens), np.int32), 0
    for row, (values, size) in zip(features, templates):
        np.add(values, offset, out=row)
        offset += size
    return features, offset


def _count_char_transitions(tokens: Tokens) -> np.ndarray:
    """Count transitions between lower case, upper case and digits in each token. Random strings tend to have many."""
    classes = tokens.characters & (LOWER | UPPER | DIGIT)
    is_transition = (
        (classes[:-1] != classes[1:]) & (classes[:-1] > 0) & (classes[1:] > 0)
    )
    token_indices = (
        np.searchsorted(tokens.start, np.flatnonzero(is_transition), side="right") - 1
    )
    return np.bincount(token_indices, minlength=len(tokens.start))


def _find_preceding_key(padded_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Encode the ID of the last non-delimiter token before each position, and whether `:` or `=` occurs in between."""
    key_positions = np.maximum.accumulate(
        np.where(_IS_DELIMITER[padded_ids], 0, np.arange(len(padded_ids)))
    )[positions - 1]
    assignment_counts = np.cumsum(_IS_ASSIGNMENT_OPERATOR[padded_ids])
    return 2 * padded_ids[key_positions] + (
        assignment_counts[positions - 1] > assignment_counts[key_positions]
    )


def _classify_documents(tokens: Tokens, names: np.ndarray) -> np.ndarray:
    """Classify each text by its symbol and digit token ratios and by whether it contains a credential keyword."""
    token_counts = np.maximum(np.diff(tokens.bounds), 1)
    masks = (
        tokens.kinds == SYMBOL,
        (tokens.kinds & DIGIT) > 0,
        names < len(SECRET_WORDS.split()),
    )
    symbol_ratio, digit_ratio, keyword_ratio = (
        np.bincount(tokens.text[mask], minlength=len(token_counts)) / token_counts
        for mask in masks
    )
    symbol_bucket, digit_bucket = np.searchsorted(
        RATIO_BOUNDARIES, [symbol_ratio, digit_ratio]
    )
    classes = symbol_bucket * (len(RATIO_BOUNDARIES) + 1) + digit_bucket
    return 2 * classes + (keyword_ratio > 0)
