"""Plain text from wiki markup, in time proportional to the length of a page."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

COMMENT = re.compile("<!--"), "-->"
NOTE = re.compile(r"<ref\b[^<>]*>", re.A), "</ref>"
TABLE = re.compile(r"\{\|"), "|}"
SHORT_NOTE = re.compile(r"<ref\b[^<>]*/>", re.A)
BRACKETS = re.compile(r"(\{\{|\}\}|\[\[|\]\])")
# links of these kinds show a file or sort the page; their text is not part of it
UNREAD_LINK = re.compile("(?:file|image|category):", re.I)
WEB_LINK = re.compile(r"\[https?://[^\s\[\]]*\s?([^\[\]]*)\]", re.A)
TAG = re.compile("</?[A-Za-z][^<>]*>")
EMPHASIS = re.compile("'{2,}")
HEADING = re.compile(r"^=[^\n]*=[^\S\n]*$", re.A | re.M)
# pages of a batch that are Python strings at once
PAGES = 64


def _without(text: str, opening: re.Pattern, closing: str) -> str:
    """``text`` with a blank for everything from an opening mark to the next closing one."""
    kept, at = [], 0
    while found := opening.search(text, at):
        end = text.find(closing, found.end())
        if end < 0:
            break
        kept += text[at:found.start()], " "
        at = end + len(closing)
    return "".join(kept) + text[at:]


def _resolve_brackets(text: str) -> str:
    """Drop templates and unread links; other links become their labels.

    Reads the text once. Marks that are still open are kept on a stack, each
    with its place in the output; what closes one only changes the end of the
    output. Marks that are never closed stay as they are.
    """
    out, marks, templates = [], [], 0
    for piece in BRACKETS.split(text):
        if piece in ("{{", "[["):
            # [mark, place in the output, whether its text is read, whether its target has ended]
            marks.append([piece, len(out), True, False])
            templates += piece == "{{"
            out.append(piece)
        elif piece == "}}" and templates:
            while marks[-1][0] != "{{":
                marks.pop()
            out[marks.pop()[1]:] = [" "]
            templates -= 1
        elif piece == "]]" and marks and marks[-1][0] == "[[":
            _, start, read, _ = marks.pop()
            if read:
                out[start] = ""
            else:
                out[start:] = [" "]
        else:
            if marks and marks[-1][0] == "[[":
                mark = marks[-1]
                start = mark[1]
                if len(out) == start + 1 and UNREAD_LINK.match(piece):
                    mark[2] = False
                if mark[2] and not mark[3] and "|" in piece:
                    # the target is kept with the opening mark, in case the link is never closed
                    target, piece = piece.split("|", 1)
                    out[start:] = ["".join([*out[start:], target, "|"])]
                    mark[3] = True
            out.append(piece)
    return "".join(out)


def plain_text(markup: str) -> str:
    """One page without comments, notes, templates, tables, tags and marks; links keep their labels."""
    text = _without(markup, *COMMENT)
    text = _without(SHORT_NOTE.sub(" ", text), *NOTE)
    text = _without(_resolve_brackets(text), *TABLE)
    text = EMPHASIS.sub("", TAG.sub(" ", WEB_LINK.sub(r"\1", text)))
    return HEADING.sub(lambda line: line[0].strip("= \t\r"), text).strip()


def plain_texts(pages: pa.Array) -> pa.Array:
    """:func:`plain_text` of every page; null stays null. Only ``PAGES`` pages at a time become Python strings."""
    parts = [pa.array([None if p is None else plain_text(p) for p in pages[i:i + PAGES].to_pylist()], pa.string())
             for i in range(0, len(pages), PAGES)]
    return pa.concat_arrays([pa.array([], pa.string()), *parts])


def strip_markup(text: Column) -> Column:
    """:func:`plain_text` of a column, over Arrow batches; null stays null."""
    @F.arrow_udf("string")
    def strip(pages: pa.Array) -> pa.Array:
        return plain_texts(pages)

    # a deterministic function would be run again for every condition on its result
    return strip.asNondeterministic()(text)
