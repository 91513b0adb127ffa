"""Plain, slow versions of what the library does in bulk, to compare it with."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from accountloom.sources.schemas import Feed


def edit_distance(one: str, other: str) -> int:
    """Levenshtein distance over code points."""
    row = list(range(len(other) + 1))
    for i, left in enumerate(one, start=1):
        above, row = row, [i]
        for j, right in enumerate(other, start=1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (left != right)))
    return row[-1]


def find_components(edges: Iterable[tuple]) -> dict:
    """The smallest node that each node with an edge to another one reaches."""
    groups: dict[object, set] = {}
    for a, b in edges:
        if a != b:
            merged = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def is_blank(text: str | None) -> bool:
    """Whether the text is missing or only spaces."""
    return not (text or "").strip(" ")


def normalize_text(text: str) -> str:
    """The text trimmed and in lower case."""
    return text.strip(" ").lower()


def split_csv_line(line: str) -> list[str] | None:
    """The fields of a line, read character by character; None if its quoting is broken."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "closed"):
            fields[-1] += char if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def parse_value(text: str, kind: str) -> object:
    """A non-empty CSV field as a value of the type; raises ValueError if it is not one."""
    if kind == "string":
        return text
    if kind == "date" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return date.fromisoformat(text)
    if kind == "double" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return float(text)
    limit = {"int": 2**31, "bigint": 2**63}.get(kind, 0)
    if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(text)


@dataclass
class CsvRecord:
    """One non-empty line after the header."""

    file: dict
    line_no: int
    values: dict
    mistyped: set[str]
    unmapped: list[str]
    is_accepted: bool


def csv_header(file: dict) -> list[str]:
    """The names in the first line of an upload."""
    first_line = re.split("\r?\n", file["file_text"])[0]
    return (split_csv_line(first_line) or []) if first_line else []


def csv_records(
    files: list[dict], feed: Feed, aliases: dict | None = None
) -> Iterator[CsvRecord]:
    """The records of all uploads of a feed."""
    for file in (file for file in files if file["file_name"] == feed.file_name):
        header = csv_header(file)
        labels = {n: n if n in header else (aliases or {}).get(n) for n in feed.fields}
        field_at = {
            header.index(label): name
            for name, label in labels.items()
            if label in header
        }
        for line_no, line in enumerate(re.split("\r?\n", file["file_text"]), start=1):
            if line_no == 1 or not line:
                continue
            record = CsvRecord(
                file, line_no, dict.fromkeys(feed.fields), set(), [], False
            )
            cells = split_csv_line(line)
            if cells is not None and len(cells) == len(header):
                for place, cell in (
                    (place, cell) for place, cell in enumerate(cells) if cell
                ):
                    _parse_cell_into_record(
                        record, feed, field_at.get(place), header[place], cell
                    )
                record.is_accepted = not record.mistyped and not is_blank(
                    record.values[feed.key]
                )
            yield record


def _parse_cell_into_record(
    record: CsvRecord, feed: Feed, field: str | None, label: str, cell: str
) -> None:
    if field is None:
        record.unmapped.append(f"{label}={cell}")
        return
    try:
        record.values[field] = parse_value(cell, feed.fields[field])
    except ValueError:
        record.mistyped.add(field)


def parse_json_objects(text: str) -> list[dict] | None:
    """The objects of a file that is one JSON array of objects, else None. Decimals stay text."""

    def refuse(constant: str) -> None:
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_float=str, parse_constant=refuse)
    except ValueError:
        return None
    is_whole = isinstance(parsed, list) and all(
        isinstance(item, dict) for item in parsed
    )
    return parsed if is_whole else None


def json_value_to_text(value: object) -> str | None:
    """A member's value as a text field takes it."""
    return value if value is None or isinstance(value, str) else json.dumps(value)
