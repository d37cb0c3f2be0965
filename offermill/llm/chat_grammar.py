"""Chat template grammar and parser, with a renderer that verifies its output by parsing it back.

    conversation = { turn }
    turn         = role-opener text role-closer | other-opener [ name separator ] text other-closer

Rendered texts and role names never contain a control string. Any occurrence is broken up by
inserting the escape character and a dot, so that no tokenizer can match it either. Unescaping
removes this sequence. A doubled escape character represents a literal one.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation; the role may be unknown."""

    role: str | None
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn and the offsets of its escaped text in the formatted string."""

    turn: Turn
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """Raised when a string cannot be parsed as a sequence of turns."""


def _default_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Opening and closing markers for each role, with fallback markers for any other role."""

    markers: Mapping[str, tuple[str, str]] = field(default_factory=_default_markers)
    other_markers: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    escape_char: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        all_markers = self.control_strings
        if len(self._roles) < len(self.markers) or self.other_markers[0] in self._roles:
            raise ValueError("every role needs an opening marker of its own")
        if len(self.escape_char) != 1 or self.escape_char in "".join(
            [".", *all_markers]
        ):
            raise ValueError(
                "the escape must be one character, not a dot and not in any marker"
            )
        if min(map(len, all_markers)) < 2:
            raise ValueError(
                "a marker needs two characters, to be escaped between them"
            )

    @cached_property
    def control_strings(self) -> list[str]:
        """All markers, longest first."""
        markers = {*chain.from_iterable(self.markers.values()), *self.other_markers}
        return sorted(markers, key=lambda marker: (-len(marker), marker))

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Return a string that parses back to exactly these turns, along with the parsed turns.

        All turns are first rendered verbatim. Escaping is then increased one level at a time, only
        for turns that fail to round-trip, so text that needs no escaping is left unchanged.
        """
        segments = [self._write(turn, None) for turn in turns]
        for escape_pattern in (*self._conflict_levels, None):
            formatted = "".join(segments)
            if (parsed := self._parse_as(formatted, turns)) is not None:
                return formatted, parsed
            segments = [
                (
                    segment
                    if self._parse_as(segment, [turn])
                    else self._write(turn, escape_pattern)
                )
                for segment, turn in zip(segments, turns)
            ]
        raise ValueError(
            "the markers run into each other, so no escaping can separate the turns"
        )

    def parse(self, formatted: str) -> Iterator[ParsedTurn]:
        """Parse turns in a single left-to-right pass, always matching the longest marker."""
        other_opener, separator, other_closer = self.other_markers
        matches = self._marker_pattern.finditer(formatted)
        position = 0
        for opening in matches:
            role = self._roles.get(opening[0])
            start = opening.end()
            closing = next(matches, None)
            if opening.start() != position or (
                role is None and opening[0] != other_opener
            ):
                break
            expected_closer = other_closer if role is None else self.markers[role][1]
            if role is None and closing and closing[0] == separator:
                role = self.unescape(formatted[start : closing.start()])
                start = closing.end()
                closing = next(matches, None)
            if closing is None or closing[0] != expected_closer:
                break
            text = self.unescape(formatted[start : closing.start()])
            yield ParsedTurn(Turn(role, text), start, closing.start())
            position = closing.end()
        if position != len(formatted):
            raise ChatSyntaxError(f"no whole turn starts at character {position}")

    def unescape(self, text: str) -> str:
        """Unescape a turn's text."""
        segments = text.split(2 * self.escape_char)
        return self.escape_char.join(
            segment.replace(self._gap, "") for segment in segments
        )

    def _parse_as(
        self, formatted: str, expected_turns: Sequence[Turn]
    ) -> list[ParsedTurn] | None:
        try:
            parsed = list(self.parse(formatted))
        except ChatSyntaxError:
            return None
        return (
            parsed if [item.turn for item in parsed] == list(expected_turns) else None
        )

    def _write(self, turn: Turn, escape_pattern: re.Pattern | None) -> str:
        def escape(content: str) -> str:
            if escape_pattern is None:
                return content
            segments = content.split(self.escape_char)
            return (2 * self.escape_char).join(
                self._gap.join(escape_pattern.split(s)) for s in segments
            )

        if turn.role in self.markers:
            opener, closer = self.markers[turn.role]
            return opener + escape(turn.text) + closer
        opener, separator, closer = self.other_markers
        role_prefix = "" if turn.role is None else escape(turn.role) + separator
        return opener + role_prefix + escape(turn.text) + closer

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {opener: role for role, (opener, _) in self.markers.items()}

    @cached_property
    def _marker_pattern(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.control_strings)))

    @property
    def _gap(self) -> str:
        return self.escape_char + "."

    @cached_property
    def _conflict_levels(self) -> tuple[re.Pattern, re.Pattern]:
        """Escape insertion patterns: inside control strings first, then also at text boundaries."""
        inside_marker = "|".join(
            f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            for marker in self.control_strings
        )
        return re.compile(inside_marker), re.compile(rf"{inside_marker}|\A|\Z")
