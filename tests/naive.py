"""Naive reference implementations for checking Spark logic that cannot be expressed in SQL."""

import csv
import fnmatch
import io
import itertools
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable

import regex

Document = dict[str, list[str]]
Matcher = Callable[[Document], bool]

WORD = r"[\p{L}\p{N}]+"
ITEM = rf'(?:{WORD}|"[^"]*")'
OPERATORS = {
    "OR": lambda a, b: a or b,
    "AND": lambda a, b: a and b,
    "NOT": lambda a, b: a and not b,
}


def jaro_winkler(left: str, right: str) -> float:
    a, b = left.encode(), right.encode()
    window = max(max(len(a), len(b)) // 2 - 1, 0)
    matched, used = [], set()
    for i, byte in enumerate(a):
        for j in range(max(i - window, 0), min(i + window + 1, len(b))):
            if b[j] == byte and j not in used:
                matched.append(byte)
                used.add(j)
                break
    m = len(matched)
    if m == 0:
        return 0.0
    t = sum(byte != b[j] for byte, j in zip(matched, sorted(used))) // 2
    jaro = (m / len(a) + m / len(b) + (m - t) / m) / 3
    prefix_len = len(
        list(itertools.takewhile(lambda pair: pair[0] == pair[1], zip(a[:4], b)))
    )
    return jaro + prefix_len * 0.1 * (1 - jaro) if jaro > 0.7 else jaro


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def tokens(text: str | None) -> list[str]:
    chars = (
        unicodedata.normalize("NFD", char) if regex.match(r"\p{Latin}", char) else char
        for char in (text or "").lower()
    )
    return regex.findall(
        r"[\p{L}\p{N}\p{Co}]+", regex.sub(r"\p{M}", "", "".join(chars))
    )


def is_plain(text: str | None) -> bool:
    return (
        bool(tokens(text))
        and not set(text) & set('"*^:()')
        and not set(text.split(" ")) & set(OPERATORS)
    )


def _phrase_spans(field: list[str], terms: list[str]) -> list[tuple[int, int]]:
    starts = range(len(field)) if terms else []
    return [
        (i, i + len(terms) - 1) for i in starts if field[i : i + len(terms)] == terms
    ]


def _parse_operand(text: str) -> Matcher:
    terms = tokens(text)
    if text.startswith('"'):
        return lambda document: any(
            _phrase_spans(field, terms) for field in document.values()
        )
    if text.endswith("*"):
        return lambda document: any(
            t.startswith(terms[0]) for field in document.values() for t in field
        )
    return lambda document: all(
        any(term in field for field in document.values()) for term in terms
    )


def _combine_matchers(operator: str, left: Matcher, right: Matcher) -> Matcher:
    return lambda document: OPERATORS[operator](left(document), right(document))


def _parse_expression(
    symbols: list[str], levels: tuple[str, ...] = tuple(OPERATORS)
) -> Matcher:
    if levels:
        matcher = _parse_expression(symbols, levels[1:])
        while symbols[0] == levels[0]:
            matcher = _combine_matchers(
                symbols.pop(0), matcher, _parse_expression(symbols, levels[1:])
            )
        return matcher
    symbol = symbols.pop(0)
    if symbol == "(":
        matcher = _parse_expression(symbols)
        if symbols.pop(0) == ")":
            return matcher
    elif (
        regex.fullmatch(rf'{WORD}\*?|"[^"]*"', symbol)
        and symbol.rstrip("*") not in OPERATORS
    ):
        return _parse_operand(symbol)
    raise SyntaxError(symbol)


def _near_matcher(phrases: list[list[str]], max_distance: int) -> Matcher:
    def is_within_distance(field: list[str]) -> bool:
        return any(
            max(start for start, _ in spans) - min(end for _, end in spans) - 1
            <= max_distance
            for spans in itertools.product(
                *(_phrase_spans(field, terms) for terms in phrases)
            )
        )

    return lambda document: any(map(is_within_distance, document.values()))


def parse_query(query: str | None) -> tuple[str | None, Matcher | None]:
    """Return the query type and a document predicate, or ``(None, None)`` if it is malformed."""
    text = (query or "").strip(" ")
    if is_plain(text):
        return "terms", _parse_operand(text)
    if regex.fullmatch(r'"[^"]*"', text):
        return "phrase", _parse_operand(text)
    if regex.fullmatch(rf"{WORD}\*", text):
        return "prefix", _parse_operand(text)
    parts = regex.split(" (AND|OR|NOT) ", text)
    if len(parts) == 3 and is_plain(parts[0]) and is_plain(parts[2]):
        return "boolean", _combine_matchers(
            parts[1], _parse_operand(parts[0]), _parse_operand(parts[2])
        )
    if match := regex.fullmatch(
        rf"(name|postal_code|siret|city|is_association) *: *({ITEM})", text
    ):
        terms = tokens(match[2])
        return "field", lambda document: bool(
            _phrase_spans(document.get(match[1], []), terms)
        )
    if regex.fullmatch(rf"\^{ITEM}", text):
        terms = tokens(text)
        return "initial", lambda document: any(
            _phrase_spans(f[: len(terms)], terms) for f in document.values()
        )
    if match := regex.fullmatch(
        rf"NEAR\(({ITEM}(?: +{ITEM})+)(?:, ?([0-9]+))?\)", text
    ):
        return "near", _near_matcher(
            [tokens(item) for item in regex.findall(ITEM, match[1])],
            int(match[2] or 10),
        )
    symbols = [*regex.findall(rf'{WORD}\*?|"[^"]*"|[^ ]', text), ""]
    try:
        matcher = _parse_expression(symbols)
    except SyntaxError:
        return None, None
    return ("expression", matcher) if symbols == [""] else (None, None)


class BruteForceSearcher:
    """Reference search implementation that scans every document."""

    def __init__(self, documents: Iterable[dict]) -> None:
        self.entries = [
            (row, {field: tokens(row[field]) for field in ("name", "postal_code")})
            for row in documents
        ]

    def search(
        self, q: str | None, dept: str | None = None, postal_code: str | None = None
    ) -> list[dict] | None:
        _, matcher = parse_query(q)
        if matcher is None:
            return None
        hits = [row for row, document in self.entries if matcher(document)]
        if dept:
            return [row for row in hits if (row["postal_code"] or "").startswith(dept)]
        return [
            row for row in hits if not postal_code or row["postal_code"] == postal_code
        ]


def greedy_matching(
    links: Iterable[tuple[str, str, float]],
) -> list[tuple[str, str, float]]:
    selected_links = []
    matched_sirets = set()
    matched_associations = set()
    for link in sorted(links, key=lambda link: (-round(link[2], 9), link[0], link[1])):
        if link[0] not in matched_sirets and link[1] not in matched_associations:
            selected_links.append(link)
            matched_sirets.add(link[0])
            matched_associations.add(link[1])
    return selected_links


def components(edges: Iterable[tuple[str, str]]) -> set[frozenset[str]]:
    component_by_node: dict[str, frozenset[str]] = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def shard_contents(lines: Iterable[dict]) -> dict[str, str]:
    contents = defaultdict(str)
    for line in sorted(lines, key=lambda line: line["line_no"]):
        contents[line["file_path"]] += line["line_text"] + "\n"
    return contents


def read_shard(
    path: str, content: str, header: list[str]
) -> tuple[str, list[list[str | None]]]:
    """Parse a shard and return its status and records, without validating field counts."""
    if not fnmatch.fnmatch(path.split("/")[-1], "rna_waldec_*.csv"):
        return "ignored", []
    reader = csv.reader(
        io.StringIO(content.removeprefix("\ufeff"), newline=""), delimiter=";"
    )
    records = [[value or None for value in record] for record in reader if record]
    return ("ok", records[1:]) if records[:1] == [header] else ("bad_header", [])


def area_under_curve(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    negatives_below = concordant_pairs = positives = 0
    for _, tied in itertools.groupby(
        sorted(scores_and_labels), key=lambda pair: pair[0]
    ):
        labels = [label for _, label in tied]
        concordant_pairs += sum(labels) * (negatives_below + labels.count(False) / 2)
        negatives_below += labels.count(False)
        positives += sum(labels)
    return concordant_pairs / (positives * negatives_below)
