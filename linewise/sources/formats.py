"""Conventions of the factory tools' CSV files that readers and writers share."""

from __future__ import annotations

# Java charset names for the encodings the factory tools use. CP932 must be
# 'windows-31j': the alias 'cp932' maps some characters (such as circled
# digits) differently.
CHARSETS = {
    "cp932": "windows-31j", "windows-31j": "windows-31j", "ms932": "windows-31j",
    "shift-jis": "Shift_JIS", "shift_jis": "Shift_JIS", "sjis": "Shift_JIS",
    "utf-8": "UTF-8", "utf8": "UTF-8",
}

PAIR_HEADER = ["X_TIME", "Y_TIME", "DURATION_MS"]


def java_charset(encoding: str) -> str:
    """The Java charset name for an encoding label."""
    return CHARSETS.get(encoding.lower(), encoding)
