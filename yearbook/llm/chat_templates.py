"""Chat templates that define turn delimiters and escape text to prevent special token injection."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc

_ROLE_PLACEHOLDER = "{role}"
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """A header and footer for each named role, plus an `other` fallback with `{role}` in its header.

    Every footer must contain one of `controls`, the strings that a tokenizer maps to special tokens. In turn
    text, these are escaped with a backslash after their first character, and existing backslashes are doubled.
    """

    frames: Mapping[str, tuple[str, str]]
    other: tuple[str, str]
    controls: tuple[str, ...]

    def __post_init__(self) -> None:
        for control in self.controls:
            overlaps_itself = any(
                control.startswith(control[i:]) for i in range(1, len(control))
            )
            if len(control) < 2 or "\\" in control or overlaps_itself:
                raise ValueError(
                    f"{control!r} is too short, holds a backslash, or can overlap itself."
                )
        for _, footer in (*self.frames.values(), self.other):
            if not any(control in footer for control in self.controls):
                raise ValueError(
                    f"The footer {footer!r} holds no control string, so a text could imitate it."
                )

    def frame(self, role: str) -> tuple[str, str]:
        header, footer = self.frames.get(role, self.other)
        return header.replace(_ROLE_PLACEHOLDER, quote(role, safe="")), footer

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for control in self.controls:
            texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
        return texts

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into the role and unescaped text of each turn."""
        turns, position = [], 0
        while position < len(formatted):
            if not (header := self._header_pattern.match(formatted, position)):
                raise ValueError(f"No turn starts at character {position}.")
            role = (
                unquote(header["role"])
                if header["role"] is not None
                else self._roles[header[0]]
            )
            footer = self.frame(role)[1]
            end = formatted.index(footer, header.end())
            turns.append((role, self.unescape(formatted[header.end() : end])))
            position = end + len(footer)
        return turns

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {header: role for role, (header, _) in self.frames.items()}

    @cached_property
    def _header_pattern(self) -> re.Pattern:
        fallback_pattern = r"(?P<role>[\w.~%-]*)".join(
            map(re.escape, self.other[0].split(_ROLE_PLACEHOLDER))
        )
        return re.compile("|".join([*map(re.escape, self._roles), fallback_pattern]))


INSTRUCT = ChatTemplate(
    frames={
        "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": ("<s>[INST] ", " [/INST]"),
        "assistant": (" ", "</s>"),
    },
    other=("[ROLE]{role}\n", "[/ROLE]"),
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[ROLE]",
        "[/ROLE]",
    ),
)
CHATML = ChatTemplate(
    frames={},
    other=("<|im_start|>{role}\n", "<|im_end|>\n"),
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)
