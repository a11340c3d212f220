"""Naive reference implementations of the operators, used to compute expected test results."""

import re
import unicodedata
from collections import Counter, defaultdict
from operator import mul


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    """Return (id, shingle count, component, is kept) per document, using exact pairwise Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    parents = {doc_id: doc_id for doc_id in texts}
    inverted_index = defaultdict(list)

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parents[max_root] = min_root
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(doc_shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return _find_spans(
        text,
        ("assign", assignment_pattern, lambda match: len(match[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 24),
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match: re.Match) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    return _find_spans(
        text,
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(get_digits(match)) <= 19
            and passes_luhn(get_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    )


def overlaps(docs: dict[int, str | None], items: dict[int, str | None]) -> list[tuple]:
    """Find overlaps by comparing every window at every alignment.

    Returns (doc id, item id, doc start, item start, length, matched word count) tuples.
    """

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", text or "").lower())

    results = []
    for doc_id, doc in ((doc_id, tokenize(text)) for doc_id, text in docs.items()):
        for item_id, item in (
            (item_id, tokenize(text)) for item_id, text in items.items()
        ):
            window_size, min_matches = (
                (13, 11) if len(item) >= 13 else (len(item), max(8, len(item)))
            )
            for shift in range(-len(item), len(doc)):
                offset = max(0, shift)
                matches = [
                    doc_word == item_word
                    for doc_word, item_word in zip(
                        doc[offset : offset + len(item)], item[offset - shift :]
                    )
                ]
                if starts := [
                    i
                    for i in range(len(matches) - window_size + 1)
                    if sum(matches[i : i + window_size]) >= min_matches
                ]:
                    span = matches[starts[0] : starts[-1] + window_size]
                    results.append(
                        (
                            doc_id,
                            item_id,
                            offset + starts[0],
                            offset - shift + starts[0],
                            len(span),
                            sum(span),
                        )
                    )
    return results


def top_k(queries: dict[int, list], corpus: dict[int, list], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        neg_scores = [
            (-sum(map(mul, query, vector)), other_id)
            for other_id, vector in corpus.items()
            if other_id != query_id
        ]
        results += [
            (query_id, rank, other_id, -neg_score)
            for rank, (neg_score, other_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return results


def _find_spans(text: str | None, *rules: tuple) -> list[tuple[str, int, int]]:
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]
