"""Brute-force reference implementations of the operators."""

import hashlib
import os
import re
from collections import Counter
from functools import cache

import tokenizers
import xxhash


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def sliding_windows(sequence, size: int) -> list:
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def deduplicate_words(texts: dict[int, str], size: int) -> dict[int, list[str]]:
    """Return each document's words, excluding those in any window seen in an earlier document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = tuple(split_words(texts[doc_id]))
        duplicate_starts = [
            start
            for start, window in enumerate(sliding_windows(words, size))
            if window in seen
        ]
        duplicate_positions = {
            start + offset for start in duplicate_starts for offset in range(size)
        }
        result[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        seen.update(sliding_windows(words, size))
    return result


def deduplicate_bytes(
    texts: dict[int, str], size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return, per document, the byte spans covered by previously seen windows and the remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        encoded = texts[doc_id].encode()
        duplicate_mask = bytearray(len(encoded))
        for start, window in enumerate(sliding_windows(encoded, size)):
            if window in seen:
                duplicate_mask[start : start + size] = b"\1" * size
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result[doc_id] = spans, bytes(
            byte
            for byte, is_duplicate in zip(encoded, duplicate_mask)
            if not is_duplicate
        )
    return result


def fingerprint(text: str) -> int:
    words = split_words(text.encode().lower().decode())
    shingles = sliding_windows(words, min(4, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    """Map each id to the smallest id in its component, linking fingerprints within Hamming distance ``radius``."""
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [root] if component_ids.setdefault(root, root) == root else []
        while stack:
            value = fingerprints[stack.pop()]
            neighbors = [
                other
                for other in fingerprints.keys() - component_ids
                if (fingerprints[other] ^ value).bit_count() <= radius
            ]
            component_ids |= dict.fromkeys(neighbors, root)
            stack += neighbors
    return component_ids


def text_metrics(text: str) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = tuple(split_words(text))
    lines = [line for line in text.split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeated = {
        start + offset
        for start, window in enumerate(sliding_windows(words, 3))
        if trigram_counts[window] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def normalized_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def benchmark_hits(text: str, items: list[tuple], size: int) -> tuple[set[int], list]:
    """Return the word positions covered by any benchmark n-gram and the ids of the matching items."""
    words = normalized_words(text)
    item_ids_by_window = {}
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        if item_words := normalized_words(item_text):
            for window in sliding_windows(item_words, min(size, len(item_words))):
                item_ids_by_window.setdefault(window, set()).add(item_id)
    for length in set(map(len, item_ids_by_window)):
        for start, window in enumerate(sliding_windows(words, length)):
            if window in item_ids_by_window:
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids_by_window[window]
    return hit_positions, sorted(matched_ids - {None})


@cache
def library_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def token_ids(name: str, text: str) -> list[int]:
    return library_tokenizer(name).encode(text, add_special_tokens=False).ids
