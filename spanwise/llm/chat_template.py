"""Grammar, renderer and parser for formatted chats.

    chat   = turn*
    turn   = START field SEPARATOR field END TRAILER
    field  = (code | any character that does not start a control string)*
    code   = ESCAPE hex-digits ";"

An escape code encodes the first character of a control string, or the escape character itself. The
parser never backtracks: a field extends to the next control string, which must be the expected one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

# A (role, text) pair.
Turn = tuple[str, str]
Span = tuple[int, int]


class TurnLayout(NamedTuple):
    """Offsets of a turn, its role and its text within a chat. End offsets are exclusive."""

    turn: Span
    role: Span
    text: Span


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a turn. ``reserved`` lists other strings to escape in content."""

    start: str = "<|im_start|>"
    separator: str = "\n"
    end: str = "<|im_end|>"
    trailer: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        if not re.fullmatch("[^0-9a-f;]", self.escape):
            raise ValueError(
                "the escape must be one character that is no hex digit or semicolon"
            )
        for marker in (self.separator, *self._controls):
            if (
                re.fullmatch("[0-9a-f]*", marker)
                or self.escape in marker
                or ";" in marker
            ):
                raise ValueError(
                    f"{marker!r} is empty or could be mistaken for part of a code"
                )
        if self.parse(self._render([("", "")] * 2)[0]) != [("", "")] * 2:
            raise ValueError(
                "these markers run into each other and cannot be told apart"
            )

    def format(self, turns: Sequence[Turn]) -> tuple[str, list[TurnLayout]]:
        """Return a chat that parses back to exactly ``turns``, and the layout of each turn.

        Turns are first rendered verbatim. Until the chat round-trips, conflicts are escaped only
        in the turns that parse incorrectly, so all other content is left unchanged.
        """
        turns, escaped_turns, is_first_pass = list(turns), list(turns), True
        chat, layouts = self._render(escaped_turns)
        while self.parse(chat) != turns:
            # An escape code in raw content is itself a conflict. On later passes, all codes are ours.
            escape_codes = list(self._characters) if is_first_pass else []
            role_pattern = _compile_alternation(
                [self.separator, *self._controls, *escape_codes]
            )
            text_pattern = _compile_alternation([*self._controls, *escape_codes])
            for index, ((start, stop), role_span, text_span) in enumerate(layouts):
                if self._read_turn(chat, start) != (turns[index], stop):
                    escaped_role = self._escaped(chat, role_span, role_pattern)
                    escaped_turns[index] = escaped_role, self._escaped(
                        chat, text_span, text_pattern
                    )
            (chat, layouts), previous_chat, is_first_pass = (
                self._render(escaped_turns),
                chat,
                False,
            )
            if chat == previous_chat:
                raise ValueError(
                    "these markers run into the content and cannot be told apart"
                )
        return chat, layouts

    def parse(self, chat: str) -> list[Turn] | None:
        """Parse a chat into turns, or return None if it does not match the grammar."""
        turns, position = [], 0
        while position < len(chat):
            if not (parsed := self._read_turn(chat, position)):
                return None
            turn, position = parsed
            turns.append(turn)
        return turns

    def unescape(self, field: str) -> str:
        """Replace the escape codes in a field with the original characters."""
        return self._any_code.sub(lambda match: self._characters[match[0]], field)

    def _render(self, turns: Iterable[Turn]) -> tuple[str, list[TurnLayout]]:
        segments, layouts, start = [], [], 0
        for role, text in turns:
            segments += [self.start, role, self.separator, text, self.end, self.trailer]
            role_start = start + len(self.start)
            text_start = role_start + len(role) + len(self.separator)
            stop = text_start + len(text) + len(self.end) + len(self.trailer)
            field_spans = (role_start, role_start + len(role)), (
                text_start,
                text_start + len(text),
            )
            layouts.append(TurnLayout((start, stop), *field_spans))
            start = stop
        return "".join(segments), layouts

    def _read_turn(self, chat: str, start: int) -> tuple[Turn, int] | None:
        """Return the turn at ``start`` and its end offset, or None if it is malformed."""
        if not chat.startswith(self.start, start):
            return None
        role_start = start + len(self.start)
        separator = self._after_role.search(chat, role_start)
        if not separator or separator[0] != self.separator:
            return None
        end = self._after_text.search(chat, separator.end())
        if (
            not end
            or end[0] != self.end
            or not chat.startswith(self.trailer, end.end())
        ):
            return None
        role = chat[role_start : separator.start()]
        text = chat[separator.end() : end.start()]
        return (self.unescape(role), self.unescape(text)), end.end() + len(self.trailer)

    def _escaped(
        self, chat: str, field_span: Span, conflict_pattern: re.Pattern
    ) -> str:
        """Escape each conflict that starts in a field, even if it extends past the field's end."""
        (cursor, stop), segments = field_span, []
        conflict_starts = (
            match.start() for match in conflict_pattern.finditer(chat, cursor)
        )
        for position in takewhile(lambda start: start < stop, conflict_starts):
            segments += [chat[cursor:position], self._code(chat[position])]
            cursor = position + 1
        return "".join([*segments, chat[cursor:stop]])

    def _code(self, char: str) -> str:
        return f"{self.escape}{ord(char):x};"

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.end, *self.reserved

    @cached_property
    def _characters(self) -> dict[str, str]:
        """Mapping from each escape code to the character it encodes."""
        first_chars = (
            marker[0] for marker in (self.escape, self.separator, *self._controls)
        )
        return {self._code(char): char for char in first_chars}

    @cached_property
    def _any_code(self) -> re.Pattern:
        return _compile_alternation(self._characters)

    @cached_property
    def _after_role(self) -> re.Pattern:
        return _compile_alternation([self.separator, *self._controls])

    @cached_property
    def _after_text(self) -> re.Pattern:
        return _compile_alternation(self._controls)


def _compile_alternation(literals: Iterable[str]) -> re.Pattern:
    """Compile a regex that finds the leftmost-longest match among ``literals``."""
    return re.compile("|".join(map(re.escape, sorted(literals, key=len, reverse=True))))
