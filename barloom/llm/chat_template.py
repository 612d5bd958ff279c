"""A chat template that escapes control strings so that message text can't inject turn markers."""

import re
from collections.abc import Sequence
from typing import NamedTuple, Protocol


class Turn(NamedTuple):
    role: str
    text: str


class ChatTemplate(Protocol):
    """The template interface required to format conversations."""

    def escape(self, text: str) -> str:
        """Return the text with all control strings escaped."""

    def render(self, turns: Sequence[Turn]) -> str:
        """Render already escaped turns as a single training text."""


# Opening and closing markers of the standard roles. Other roles are written between two markers.
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_BEGIN = "<s>"
_ROLE = "[ROLE]"
_ROLE_END = "[/ROLE]"
_TURN_END = "[/TURN]"

CONTROL_STRINGS = (
    _BEGIN,
    _ROLE,
    _ROLE_END,
    _TURN_END,
    *sum(_ROLE_MARKERS.values(), ()),
)

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in _ROLE_MARKERS.items()}


class BracketTemplate:
    r"""Renders ``<s>[INST]question[/INST][REPLY]answer</s>``.

    Escaping doubles each backslash and inserts one after the first character of each control
    string, so ``</s>`` becomes ``<\/s>``.
    """

    def escape(self, text: str) -> str:
        escaped = text.replace("\\", "\\\\")
        return re.sub(
            _CONTROL_PATTERN, lambda match: f"{match[0][0]}\\{match[0][1:]}", escaped
        )

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text)

    def render(self, turns: Sequence[Turn]) -> str:
        parts = [_BEGIN]
        for role, text in turns:
            opening, closing = _ROLE_MARKERS.get(role) or (
                f"{_ROLE}{role}{_ROLE_END}",
                _TURN_END,
            )
            parts += (opening, text, closing)
        return "".join(parts)

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a rendered conversation back into its original turns."""
        parts = re.split(f"({_CONTROL_PATTERN})", rendered)
        turns, role = [], ""
        for marker, text in zip(
            parts[1::2], map(self.unescape, parts[2::2]), strict=True
        ):
            if marker == _ROLE:
                role = text
            elif marker == _ROLE_END or marker in _ROLE_BY_MARKER:
                turns.append(Turn(_ROLE_BY_MARKER.get(marker, role), text))
        return turns
