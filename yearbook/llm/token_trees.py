"""Incremental token counting with a segment tree over the pre-tokens of a document.

A BPE tokenizer splits text into pre-tokens and encodes each independently, so a document's token count is a sum over
its pre-tokens. Each leaf covers consecutive whole pre-tokens, and each node stores the character and token counts
of its subtree. Character counts are used to locate an edit; the root's token count is the document total.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from yearbook.llm.vocabularies import LOOKAHEAD, Encoder

LEAF_PRE_TOKENS = 32


class TokenTree:
    """Array-backed segment tree: root at 1, children of `i` at `2i` and `2i + 1`, and leaves in the second half."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of_text(cls, text: str, encoder: Encoder) -> TokenTree:
        return cls(
            *_build_sum_tree(
                _build_leaves(encoder.split(text), encoder, opens_text=True)
            )
        )

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def follow_edit(self, new_text: str, start: int, end: int, encoder: Encoder) -> int:
        """Update the tree after `start:end` of the old text is replaced. Return the number of characters re-encoded.

        Pre-tokenization restarts at the last leaf boundary the edit cannot affect, and stops once a pre-token ends
        on an old leaf boundary after the edit, since the split is unchanged from there on. A pre-token that becomes
        the first in the text is also re-encoded.
        """
        length_delta = len(new_text) - self.chars[1]
        first_leaf, leaf_offset = self._find_leaf(max(start - LOOKAHEAD, 0))
        stop_leaf = first_leaf + 1
        old_boundary = leaf_offset + self.chars[first_leaf]
        position = leaf_offset
        pre_tokens = []
        matches = encoder.pattern.finditer(new_text, leaf_offset)
        while True:
            while old_boundary < end or old_boundary + length_delta < position:
                stop_leaf, old_boundary = (
                    stop_leaf + 1,
                    old_boundary + self.chars[stop_leaf],
                )
            if old_boundary + length_delta == position and (position or not new_text):
                break
            pre_tokens.append(next(matches)[0])
            position += len(pre_tokens[-1])
        self._replace_leaves(
            first_leaf, stop_leaf, pre_tokens, encoder, opens_text=leaf_offset == 0
        )
        return position - leaf_offset

    def _find_leaf(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `position`."""
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                node, offset = node + 1, offset + self.chars[node]
        return node, offset

    def _replace_leaves(
        self,
        start: int,
        stop: int,
        pre_tokens: list[str],
        encoder: Encoder,
        opens_text: bool,
    ) -> None:
        """Update leaves `start:stop` and their ancestors in place, or rebuild the tree with more leaves on overflow."""
        leaf_size = max(-(-len(pre_tokens) // (stop - start)), 1)
        if leaf_size > 2 * LEAF_PRE_TOKENS:
            nodes = list(zip(self.chars, self.tokens))
            leaves = (
                nodes[len(nodes) // 2 : start]
                + _build_leaves(pre_tokens, encoder, opens_text)
                + nodes[stop:]
            )
            self.chars, self.tokens = _build_sum_tree(
                [leaf for leaf in leaves if leaf[0]]
            )
            return
        leaves = iter(_build_leaves(pre_tokens, encoder, opens_text, leaf_size))
        for node in range(start, stop):
            n_chars, n_tokens = next(leaves, (0, 0))
            char_delta = n_chars - self.chars[node]
            token_delta = n_tokens - self.tokens[node]
            for height in range(node.bit_length()):
                self.chars[node >> height] += char_delta
                self.tokens[node >> height] += token_delta


def _build_leaves(
    pre_tokens: Sequence[str],
    encoder: Encoder,
    opens_text: bool,
    leaf_size: int = LEAF_PRE_TOKENS,
) -> list[tuple[int, int]]:
    """Return the character and token counts for each batch of `leaf_size` pre-tokens."""
    counts = list(map(encoder.count, pre_tokens))
    if opens_text and counts:
        counts[0] = encoder.count_first(pre_tokens[0])
    return list(
        zip(
            map(len, map("".join, batched(pre_tokens, leaf_size))),
            map(sum, batched(counts, leaf_size)),
        )
    )


def _build_sum_tree(leaves: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    chars, tokens = map(
        list, zip(*([(0, 0)] * capacity + leaves + [(0, 0)] * (capacity - len(leaves))))
    )
    for node in range(capacity - 1, 0, -1):
        chars[node] = chars[2 * node] + chars[2 * node + 1]
        tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
    return chars, tokens
