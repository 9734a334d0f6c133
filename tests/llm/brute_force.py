"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter, defaultdict


def remove_repeated_spans(
    docs: list[tuple[int | None, str | None]], window: int
) -> list[tuple[int | None, bytes, int]]:
    """Return each document's ID, remaining bytes and number of removed spans."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_by_span: dict[bytes, int] = {}
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(text) - window + 1):
            first_doc_by_span.setdefault(text[offset : offset + window], doc_id)
    results = []
    for doc_id, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_span[text[offset : offset + window]] < doc_id
            ):
                removal_mask[offset : offset + window] = b"x" * window
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((doc_id, remaining_bytes, len(re.findall(b"x+", removal_mask))))
    return results


def shingle_set(text: str | None) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def near_duplicate_groups(
    docs: list[tuple[int, str | None]], threshold_percent: int
) -> list[tuple[int, int, int, bool]]:
    """Return each document's ID, shingle count, connected component ID and whether it is retained."""
    shingles_by_doc = {doc_id: shingle_set(text) for doc_id, text in docs}
    inverted_index, components = defaultdict(list), {
        doc_id: {doc_id} for doc_id in shingles_by_doc
    }
    for doc_id, shingles in shingles_by_doc.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if (
                100 * overlap
                >= threshold_percent
                * (len(shingles) + len(shingles_by_doc[other_id]) - overlap)
                and other_id not in components[doc_id]
            ):
                merged = components[doc_id] | components[other_id]
                components |= dict.fromkeys(merged, merged)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingles_by_doc[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in components.items()
    ]


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    costs = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        previous_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    previous_costs[j] + (text_char != passage_char),
                    previous_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    """Count the phrases in a greedy parse of ``text`` into substrings of ``sample``; an unseen byte is one phrase."""
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count
