"""A ChatML-style chat template that round-trips arbitrary text losslessly.

Text containing ``<|`` could inject a fake turn, so it is escaped with an extra backslash between those two
characters. All other text is unchanged. Roles are percent-encoded.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_CONTROL = re.compile(r"<(\\*\|)")
_ESCAPED_CONTROL = re.compile(r"<\\(\\*\|)")


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1", text) if "|" in text else text


def unescape(text: str) -> str:
    return _ESCAPED_CONTROL.sub(r"<\1", text)


def render(turns: Sequence[Turn]) -> str:
    """Render a conversation as a single string."""
    return "".join(
        f"{TURN_START}{quote(role)}\n{escape(text)}{TURN_END}\n" for role, text in turns
    )


def parse(formatted: str) -> list[Turn]:
    """Parse the output of ``render`` back into the original turns."""
    return [
        Turn(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)
    ]
