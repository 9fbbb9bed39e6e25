"""Brute-force reference implementations that share no code with the corpus operators."""

import re
from collections import defaultdict
from itertools import combinations

import xxhash


def is_luhn_valid(digits):
    digit_sums = (
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])
    )
    return sum(digit_sums) % 10 == 0


def find_base_pii_spans(text):
    """Return (kind, start, end) for every email, IP address, card number and phone number."""

    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: all(int(octet) <= 255 for octet in m.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def remove_repeated_substrings(texts, window_size):
    """Return the removed byte ranges and the remaining bytes for each text, in input order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            window = data[start : start + window_size]
            if window in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(window)
        remaining = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        results.append(
            ([run.span() for run in re.finditer(b"x+", duplicate_mask)], remaining)
        )
    return results


def simhash(text, shingle_size=3):
    """Return the SimHash fingerprint as an unsigned 64-bit integer."""
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    hashes = [
        f"{xxhash.xxh64(' '.join(words[s : s + shingle_size]), 42).intdigest():064b}"
        for s in starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def close_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    neighbours, components = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for node in nodes:
        component, frontier = set(), set() if node in components else {node}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours[member] for member in frontier)) - component
            )
        components |= dict.fromkeys(component, frozenset(component))
    return components


def edit_distance(pattern, words, anywhere=False):
    """Return the Levenshtein distance from `pattern` to `words` (its closest span if `anywhere`)."""
    row = [0] * (len(words) + 1) if anywhere else list(range(len(words) + 1))
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
