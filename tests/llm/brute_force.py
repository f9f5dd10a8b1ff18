"""Brute-force reference implementations of the corpus operators, written for clarity rather than scale."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def text_counts(text):
    """Return ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_repeated_spans(texts, window):
    """Return the removed spans and remaining bytes for each text. ``texts`` must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        remainder = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", removed_mask)
        )
        results.append(
            ([run.span() for run in re.finditer(b"\1+", removed_mask)], remainder)
        )
    return results


def simhash(text, shingle=3):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [
            " ".join(words[i : i + shingle])
            for i in range(max(1, len(words) - shingle + 1))
        ]
        if words
        else []
    )
    hashes = [xxhash.xxh64(ngram.encode(), seed=42).intdigest() for ngram in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def min_reachable_nodes(nodes, edges):
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def hamming_components(fingerprints, radius):
    """Map each key to the smallest key in its connected component, given a dict of unsigned fingerprints."""
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return min_reachable_nodes(fingerprints, edges)


def cosine_components(rows, threshold=0.93):
    """Map each ID to ``(n_links, component_id)``. Each row must hold a unique ID, a valid vector and a label."""
    edges = []
    for label in {row[2] for row in rows}:
        ids, vectors = zip(*((row[0], row[1]) for row in rows if row[2] == label))
        unit_vectors = np.array(vectors, np.float32).astype(np.float64)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        edges += [
            (ids[a], ids[b])
            for a, b in np.argwhere(
                np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
            )
        ]
    degree = Counter(endpoint for edge in edges for endpoint in edge)
    return {
        node: (degree[node], root)
        for node, root in min_reachable_nodes([row[0] for row in rows], edges).items()
    }


def assert_valid_packing(chunks, tokens_by_doc, capacity):
    """Assert that the chunks cover each document exactly and form gapless sequences. Return the sequence lengths."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        assert chunk["doc_tokens"] == len(tokens_by_doc[chunk["doc_id"]])
        assert (
            chunk["start"] == sum(by_document[chunk["doc_id"]]) and chunk["length"] > 0
        )
        by_document[chunk["doc_id"]].append(chunk["length"])
        by_sequence[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    assert {doc_id: sum(lengths) for doc_id, lengths in by_document.items()} == {
        doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()
    }

    sequence_lengths = []
    for spans in by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        *expected_offsets, total = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and total <= capacity
        sequence_lengths.append(total)
    return sequence_lengths
