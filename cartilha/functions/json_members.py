"""Extract JSON object members with their source text preserved, without depth or length limits."""

import json
import re

WHITESPACE_PATTERN = r"[ \t\r\n]*+"
NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_TOKEN_PATTERN = re.compile(
    rf"{WHITESPACE_PATTERN}({_STRING_PATTERN}|{NUMBER_PATTERN}|true|false|null|[]{{}}:,[]){WHITESPACE_PATTERN}"
)

# Characters that can start a JSON value.
_VALUE_START_CHARS = '"{[-0123456789tfn'


def top_level_members(text: str) -> dict[str, str | None] | None:
    """Return the top-level members, or None if `text` is not a valid JSON object.

    Strings are decoded, null becomes None and other values keep their source text. Standard
    parsers reformat numbers and fail on deep nesting, so this only validates the grammar, using
    a stack of pending closing brackets.
    """
    members = {}
    bracket_stack = []
    expected_chars = "{"
    is_key = False
    pos = 0
    key, value_start = "", 0
    while (token := _TOKEN_PATTERN.match(text, pos)) and (
        first_char := token[1][0]
    ) in expected_chars:
        pos = token.end()
        if first_char == "{":
            bracket_stack.append("}")
            expected_chars, is_key = '"}', True
        elif first_char == "[":
            bracket_stack.append("]")
            expected_chars = f"{_VALUE_START_CHARS}]"
        elif first_char == ",":
            is_key = bracket_stack[-1] == "}"
            expected_chars = '"' if is_key else _VALUE_START_CHARS
        elif first_char == ":":
            expected_chars = _VALUE_START_CHARS
            value_start = pos if len(bracket_stack) == 1 else value_start
        elif first_char == '"' and is_key:
            expected_chars, is_key = ":", False
            key = json.loads(token[1]) if len(bracket_stack) == 1 else key
        else:
            if first_char in "}]":
                bracket_stack.pop()
            if not bracket_stack:
                return members if pos == len(text) else None
            if len(bracket_stack) == 1:
                members[key] = _decode_value(text[value_start : token.end(1)])
            expected_chars = f",{bracket_stack[-1]}"
            is_key = False
    return None


def _decode_value(value: str) -> str | None:
    if value.startswith('"'):
        # Unpaired surrogates can't be encoded as UTF-8, so replace them with a question mark.
        return json.loads(value).encode(errors="replace").decode()
    return None if value == "null" else value
