"""Declarative chat templates that define the turn format, loss mask and allowed role transitions."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Initial state of the state machine. After each turn, the state is that turn's role.
START_STATE = None

_FIELD = re.compile(r"(\{role\}|\{text\})")
_ROLE_CHARACTER = r"[\w.*+%-]"


class Segment(NamedTuple):
    """Part of a turn, with ``{role}`` and ``{text}`` placeholders. Included in the loss for ``trained`` roles."""

    form: str
    trained: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """A turn format (``segments``) and a state machine of allowed role ``transitions``.

    A conversation is complete if it ends in one of the ``final`` states. ``controls`` lists the control
    tokens that message text must not be able to inject. They are escaped by inserting a backslash after
    the first character, even if backslashes are already there. Nothing else changes, so escaping is
    reversible. Roles are percent-encoded.
    """

    segments: tuple[Segment, ...]
    controls: tuple[str, ...]
    transitions: Mapping[str | None, tuple[str, ...]]
    final: tuple[str, ...]

    def __post_init__(self) -> None:
        prefix = self.controls[0][0]
        turn_format = self._form
        if re.match(_ROLE_CHARACTER, prefix) or not all(
            re.fullmatch(rf"{re.escape(prefix)}[^\\{re.escape(prefix)}]+", token)
            for token in self.controls
        ):
            raise ValueError(
                "controls must begin with the same symbol, and hold neither it again nor a backslash"
            )
        is_terminated = turn_format.partition("{text}")[2].startswith(self.controls)
        if not (
            is_terminated
            and turn_format.count("{role}") == turn_format.count("{text}") == 1
        ):
            raise ValueError(
                "a turn must have {role} and {text} once each, with a control right after {text}"
            )

    @property
    def _form(self) -> str:
        return "".join(segment.form for segment in self.segments)

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is allowed."""
        allowed = F.lit(False)
        for from_state, next_roles in self.transitions.items():
            allowed |= state.eqNullSafe(from_state) & role.isin(*next_roles)
        return allowed

    def emit(self, role: Column, escaped_text: Column) -> Column:
        """Render a turn as an array of segments, each with its ``text`` and ``loss`` flag."""
        fields = {"{role}": F.url_encode(role), "{text}": escaped_text}
        return F.array(
            *(
                F.struct(
                    F.concat(
                        *(
                            fields.get(part, F.lit(part))
                            for part in _FIELD.split(segment_format)
                        )
                    ).alias("text"),
                    role.isin(*trained_roles).alias("loss"),
                )
                for segment_format, trained_roles in self.segments
            )
        )

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in ``text``."""
        return F.regexp_replace(text, self._control_pattern(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Restore text escaped by :meth:`escape`."""
        return F.regexp_replace(text, self._control_pattern(r"\\"), "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with its ``role`` and ``text``."""

        def extract_field(placeholder: str) -> Column:
            patterns = {"{role}": f"{_ROLE_CHARACTER}*", "{text}": ".*?"}
            patterns[placeholder] = f"({patterns[placeholder]})"
            turn_pattern = "".join(
                patterns.get(part, re.escape(part)) for part in _FIELD.split(self._form)
            )
            return F.regexp_extract_all(formatted, F.lit(f"(?s){turn_pattern}"))

        return F.zip_with(
            extract_field("{role}"),
            extract_field("{text}"),
            lambda role, text: F.struct(
                F.url_decode(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def _control_pattern(self, escape_pattern: str) -> str:
        suffixes = "|".join(re.escape(token[1:]) for token in self.controls)
        return (
            rf"({re.escape(self.controls[0][0])}){escape_pattern}(?=\\*+(?:{suffixes}))"
        )


CHAT_ML = ChatTemplate(
    segments=(
        Segment("<|im_start|>{role}\n"),
        Segment("{text}", trained=("assistant",)),
        Segment("<|im_end|>\n"),
    ),
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    },
    final=("assistant",),
)
