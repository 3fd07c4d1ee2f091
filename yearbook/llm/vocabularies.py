"""A common interface for pre-tokenization and token counting across three tokenizer file formats.

A pre-token is encoded independently of its context, so a text's token count is the sum over its pre-tokens.
Tokens therefore must not span a word and the following space. Vocabularies found to violate this are rejected.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import regex
import tiktoken

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum lookahead past a pre-token for any pattern in this module. None looks behind the pre-token's start.
LOOKAHEAD = 2

# SentencePiece encodes spaces as this character, and treats it as a space when it appears in the input.
_SPACE_MARK = "▁"
_SPACES_THEN_WORD = f"[ {_SPACE_MARK}]++[^ {_SPACE_MARK}]*+|[^ {_SPACE_MARK}]++"
# Split only before a space that follows a word, since some tokenizers merge line breaks with punctuation.
_UP_TO_NEXT_SPACE = r"(?s).+?(?:(?<=\S)(?= )|\Z)"
_PROBE_STRINGS = ("of the", "It's", " ", "  ", "\n", "\t", "1", ".", "中")
_PRE_TOKEN_CACHE_SIZE = 1 << 17
_MAX_CACHED_LENGTH = 32


@dataclass(frozen=True)
class Encoder:
    """A pre-tokenization `pattern` with token counters: `count_first` for the first pre-token, `count` for the rest."""

    pattern: regex.Pattern
    count: Callable[[str], int]
    count_first: Callable[[str], int]

    def split(self, text: str) -> list[str]:
        return self.pattern.findall(text, concurrent=False)


def open_vocabulary(contents: bytes, suffix: str) -> Encoder:
    """Load an encoder from a `.tiktoken` rank file, a `tokenizers` `.json` file or a SentencePiece `.model`.

    Special tokens are treated as ordinary text and never added. The last two formats define their own splitting
    rules, which are validated against short combinations of words, whitespace and punctuation.
    """
    loaders = {
        ".tiktoken": _load_tiktoken,
        ".json": _load_tokenizer_json,
        ".model": _load_sentencepiece,
    }
    if suffix not in loaders:
        raise ValueError(
            f"A vocabulary's name must end in one of {', '.join(loaders)}."
        )
    return loaders[suffix](contents)


class _TokenCountCache(dict):
    """Lazily populated cache of token counts per pre-token. All entries are evicted when it is full."""

    def __init__(self, count_tokens: Callable[[str], int]) -> None:
        self._count = count_tokens

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        count = self._count(pre_token)
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = count
        return count


def _load_tiktoken(contents: bytes) -> Encoder:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, contents.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    count = _TokenCountCache(
        lambda pre_token: len(encoding.encode_ordinary(pre_token))
    ).__getitem__
    return Encoder(regex.compile(PRE_TOKEN_PATTERN), count, count)


def _load_tokenizer_json(contents: bytes) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(contents)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _build_piecewise_encoder(
        lambda text: len(tokenizer.encode(text, add_special_tokens=False)),
        _UP_TO_NEXT_SPACE,
    )


def _load_sentencepiece(contents: bytes) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=contents)
    if any(
        _SPACE_MARK in model.id_to_piece(piece_id).lstrip(_SPACE_MARK)
        for piece_id in range(len(model))
    ):
        raise ValueError("This vocabulary has tokens that span words.")
    return _build_piecewise_encoder(
        lambda text: len(model.encode(text)), _SPACES_THEN_WORD
    )


def _build_piecewise_encoder(
    count_tokens: Callable[[str], int], pattern: str
) -> Encoder:
    """Build an encoder and check on probe strings that pre-token counts sum to the full-text count.

    A tokenizer may prepend a space to its input, so non-initial pre-tokens are encoded after a dummy word whose
    token count is then subtracted.
    """
    n_prefix_tokens = count_tokens("a")
    count = _TokenCountCache(
        lambda pre_token: count_tokens(f"a{pre_token}") - n_prefix_tokens
    ).__getitem__
    encoder = Encoder(regex.compile(pattern), count, count_tokens)
    for text in map("".join, product(_PROBE_STRINGS, repeat=3)):
        first, *rest = encoder.pattern.findall(text)
        if count_tokens(first) + sum(map(count, rest)) != count_tokens(text):
            raise ValueError("This vocabulary has tokens that span words.")
    return encoder
