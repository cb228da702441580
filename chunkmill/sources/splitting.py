"""Find split points in large CSV and JSON files in parallel, so that each split is a valid file.

Whether a newline or comma ends a record depends on all preceding bytes, but there are only a few possible parser
states. Each task therefore summarizes its byte range once per possible start state, recording the end state and
the first candidate split point. Chaining the summaries from the start of the file resolves the actual state of
every range, and hence the split points, without any task reading more than one range.
"""

from __future__ import annotations

import codecs
import re
from functools import cache
from itertools import pairwise
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa

# A quote is special only at the start of a field.
CSV_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'
CSV_RECORD_PATTERN = rf"{CSV_CELL_PATTERN}(?:,{CSV_CELL_PATTERN})*+[\r\n]"
BLANK_LINES_PATTERN = r"(?:[ \t]*+[\r\n])*+"

_PEEK_BYTES = 1 << 16


class FilePart(NamedTuple):
    """A byte range from ``start`` to ``end`` that forms a valid file when wrapped in ``head`` and ``tail``."""

    start: int
    end: int
    head: bytes = b""
    tail: bytes = b""


class Splitter(Protocol):
    def summarize(self, file: pa.NativeFile, start: int, end: int) -> Any:
        """Return a JSON-serializable summary of a byte range for use by ``cut``."""

    def cut(self, file: pa.NativeFile, summaries: list[Any]) -> list[FilePart]:
        """Return the file's splits. A file too malformed to split yields a stub that fails for the same reason."""


class JsonLinesSplitter:
    """Stateless splitter. Records never contain raw newlines, so each range is read only up to its first newline."""

    def summarize(self, file: pa.NativeFile, start: int, end: int) -> int | None:
        for offset in range(start, end, _PEEK_BYTES):
            if match := re.search(
                rb"[\r\n]", file.read_at(min(_PEEK_BYTES, end - offset), offset)
            ):
                return offset + match.start()
        return None

    def cut(self, file: pa.NativeFile, summaries: list[int | None]) -> list[FilePart]:
        return [
            FilePart(*bounds)
            for bounds in pairwise([0, *filter(None, summaries[1:]), file.size()])
        ]


class JsonArraySplitter:
    """Tracks whether a range starts after a backslash and inside a string. Nesting depth is summed across ranges."""

    _STEPS = np.zeros(256, np.int8)
    _STEPS[list(b"[{")], _STEPS[list(b"]}")] = 1, -1
    _IS_MARK = (_STEPS != 0) | (np.arange(256) == ord('"'))
    _BETWEEN_RECORDS = re.compile(rb"\}\s*+(,)\s*+\{")

    def summarize(self, file: pa.NativeFile, start: int, end: int) -> list[list[tuple]]:
        block = file.read_at(end - start, start)
        unescaped = self._scan(block, start)
        return [
            unescaped,
            self._scan(b"_" + block[1:], start) if block[:1] in b'\\"' else unescaped,
        ]

    def _scan(self, block: bytes, start: int) -> list[tuple]:
        """Return the end state, depth delta and split (offset, depth), starting outside and inside a string."""
        block = block.replace(b"\\\\", b"__").replace(b'\\"', b"__")
        data = np.frombuffer(block, np.uint8)
        offsets = np.flatnonzero(self._IS_MARK[data])
        tokens, transitions = data[offsets], []
        n_quotes = np.cumsum(tokens == ord('"'))
        for in_string in (0, 1):
            deltas = self._STEPS[tokens] * ((n_quotes + in_string) % 2 == 0)
            depths, split = np.cumsum(deltas), None
            # Records are at depth 1, so only the shallowest boundary between two objects can be a record boundary.
            boundaries = np.flatnonzero(
                (deltas[:-1] < 0) & (tokens[:-1] == ord("}")) & (tokens[1:] == ord("{"))
            )
            if len(boundaries):
                shallowest = boundaries[depths[boundaries].argmin()]
                if match := self._BETWEEN_RECORDS.match(block, offsets[shallowest]):
                    split = start + match.start(1), int(depths[shallowest])
            transitions.append(
                (
                    block.endswith(b"\\"),
                    (block.count(b'"') + in_string) % 2,
                    int(deltas.sum()),
                    split,
                )
            )
        return transitions

    def cut(
        self, file: pa.NativeFile, summaries: list[list[list[tuple]]]
    ) -> list[FilePart]:
        is_escaped = False
        in_string = 0
        depth = 0
        comma_offsets = []
        for summary in summaries:
            is_escaped, in_string, depth_delta, split = summary[is_escaped][in_string]
            if split and depth + split[1] == 1:
                comma_offsets.append(split[0])
            depth += depth_delta
        if in_string or depth or file.read_at(_PEEK_BYTES, 0).lstrip()[:1] not in b"[":
            return [FilePart(0, 0, b"[")]
        return [
            FilePart(
                prev_comma + 1,
                end,
                b"[" * (prev_comma >= 0),
                b"]" * (end < file.size()),
            )
            for prev_comma, end in pairwise([-1, *comma_offsets, file.size()])
        ]


class _CsvEncoding(NamedTuple):
    name: str
    mark: bytes
    width: int

    @classmethod
    def of(cls, file: pa.NativeFile) -> _CsvEncoding:
        prefix = file.read_at(3, 0)
        if name := {
            codecs.BOM_UTF16_LE: "utf-16-le",
            codecs.BOM_UTF16_BE: "utf-16-be",
        }.get(prefix[:2]):
            return cls(name, prefix[:2], 2)
        return cls("utf-8", prefix if prefix == codecs.BOM_UTF8 else b"", 1)

    def units(self, data: bytes) -> bytes:
        """Map each code unit to one byte. This is safe for UTF-16 because all delimiters are ASCII."""
        if self.width == 1:
            return data
        dtype = "<u2" if self.name == "utf-16-le" else ">u2"
        return (
            np.frombuffer(data, dtype, len(data) // 2)
            .clip(max=255)
            .astype(np.uint8)
            .tobytes()
        )

    def can_decode(self, data: bytes, is_first: bool, is_last: bool) -> bool:
        """Check that ``data`` decodes. A leading partial character is validated by the previous range's lookahead."""
        continuations = {
            "utf-8": rb"[\x80-\xbf]{0,3}",
            "utf-16-le": rb"(?s:.[\xdc-\xdf])?",
        }
        n_skipped = (
            0
            if is_first
            else re.match(
                continuations.get(self.name, rb"(?s:[\xdc-\xdf].)?"), data
            ).end()
        )
        try:
            codecs.getincrementaldecoder(self.name)().decode(data[n_skipped:], is_last)
        except UnicodeError:
            return False
        return True


class CsvSplitter:
    """Tracks the field parsing state at the start of each range. Every split after the first repeats the header."""

    # A prefix that produces each state: before a field, unquoted, quoted, and after a possible closing quote.
    _PREFIXES = _BEFORE, _PLAIN, _QUOTED, _AFTER_QUOTE = b",", b"x", b',"', b',""'
    _CLOSED = rb'"(?:[^"]++|"")*+"'
    _TO_LINE_END = re.compile(rb'(?:[^"\r\n]++|(?<=[^,\r\n])"|%b)*+[\r\n]' % _CLOSED)
    _TO_LAST_CELL = re.compile(
        rb'(?:[^"]++|(?<=[^,\r\n])"|%b(?!\Z))*+(?:(?P<closed>%b)|(?P<open>"))?'
        % (_CLOSED, _CLOSED)
    )
    _HEADER = re.compile(f"{BLANK_LINES_PATTERN}{CSV_RECORD_PATTERN}".encode())

    def summarize(
        self, file: pa.NativeFile, start: int, end: int
    ) -> list[tuple[int, int | None]] | None:
        """Return the end state and first record boundary per start state, or None if the range cannot be decoded."""
        encoding = _CsvEncoding.of(file)
        size = file.size()
        start, end = (
            max(bound - bound % encoding.width, len(encoding.mark))
            for bound in (start, end)
        )
        data = file.read_at(min(end + 4, size) - start, start)
        if not encoding.can_decode(data, start == len(encoding.mark), end + 4 >= size):
            return None
        code_units = encoding.units(data[: end - start])

        # Most states reach the same line end, so cache the result to scan the remainder only once.
        @cache
        def get_end_state(prefix: bytes, offset: int) -> int:
            text = prefix + code_units[offset:]
            last_field = self._TO_LAST_CELL.match(text)
            if last_field["closed"] or last_field["open"]:
                return self._PREFIXES.index(
                    self._AFTER_QUOTE if last_field["closed"] else self._QUOTED
                )
            return self._PREFIXES.index(
                self._BEFORE if text[-1:] in b",\r\n" else self._PLAIN
            )

        transitions = []
        for prefix in self._PREFIXES:
            if line := self._TO_LINE_END.match(prefix + code_units):
                line_end = line.end() - len(prefix)
                transitions.append(
                    (
                        get_end_state(self._BEFORE, line_end),
                        start + line_end * encoding.width,
                    )
                )
            else:
                transitions.append((get_end_state(prefix, 0), None))
        return transitions

    def cut(
        self, file: pa.NativeFile, summaries: list[list[tuple[int, int | None]] | None]
    ) -> list[FilePart]:
        if None in summaries:
            return [FilePart(0, 0, b"\xff")]
        encoding = _CsvEncoding.of(file)
        state = self._PREFIXES.index(self._BEFORE)
        line_ends = []
        for summary in summaries:
            state, line_end = summary[state]
            line_ends.append(line_end)
        if self._PREFIXES[state] == self._QUOTED:
            return [FilePart(0, 0, encoding.mark + '"'.encode(encoding.name))]

        header = self._header(file, encoding)
        offsets = [
            end for end in line_ends[1:] if end and len(header) < end < file.size()
        ]
        return [
            FilePart(start, end, header if start else b"")
            for start, end in pairwise([0, *offsets, file.size()])
        ]

    def _header(self, file: pa.NativeFile, encoding: _CsvEncoding) -> bytes:
        n_bytes = _PEEK_BYTES
        bom_length = len(encoding.mark)
        while True:
            data = file.read_at(n_bytes, 0)
            if match := self._HEADER.match(encoding.units(data[bom_length:])):
                return data[: bom_length + match.end() * encoding.width]
            if len(data) < n_bytes:
                return data
            n_bytes *= 2
