"""Chat template that delimits turns with markers and escapes content to prevent marker injection."""

import re
from dataclasses import dataclass
from functools import cached_property

ESCAPE_CHAR = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, `separator`, text, `closing`.

    `reserved` lists additional control strings that must not appear unescaped, by default those of
    common tokenizers and chat formats. Roles and texts are escaped by doubling each backslash and
    inserting one after the first character of every control string.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(
            len(control) < 2 or ESCAPE_CHAR in control
            for control in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    @cached_property
    def _escaped_characters(self) -> re.Pattern:
        patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})"
            for c in (*self.markers, *self.reserved)
        )
        return re.compile("|".join([re.escape(ESCAPE_CHAR), *patterns]))

    def escape(self, text: str) -> str:
        return self._escaped_characters.sub(lambda match: match[0] + ESCAPE_CHAR, text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)
