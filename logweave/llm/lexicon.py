"""A lexicon of words and stems, matched with one spelling mistake by Levenshtein automata.

The lexicon is a trie.  All distinct words of a batch walk it together: each keeps
the three states of its automaton that one mistake allows, and leaves the walk as
soon as none of them can still accept.  A mistake is a letter too many, missing or
wrong, or two neighbours swapped.  Longer terms than the trie holds are found by
their first or last letters, as one mistake leaves one of these ends whole.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa

from logweave.llm.words import text_bytes

LONGEST = 16
FUZZY_FROM = 5  # words of one letter less may only have a wrong letter or a swap, shorter ones must be spelled exactly
END = LONGEST // 2
FAR = np.int8(9)


def letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The first code points of each word (terms in the trie are no longer), and its length."""
    data, offsets = text_bytes(words)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    lengths = np.diff(starts)
    places = starts[:-1, None] + np.arange(LONGEST + 1)
    table = np.append(points, 0)[np.minimum(places, len(points))]
    return np.where(np.arange(LONGEST + 1) < lengths[:, None], table, 0), lengths


def build_trie(words: list[str], stems: list[str]) -> dict:
    """Nested dictionaries by letter; key ``""`` tells whether a word, a stem or both end there.

    Key ``None`` of the root holds the words that are too long for it, by their ends.
    """
    root: dict = {None: {}}
    for ends, terms in (("word", words), ("stem", stems)):
        for term in terms:
            if len(term) > LONGEST:
                for end in {term[:END], term[-END:]}:
                    root[None].setdefault(end, []).append(term)
                continue
            node = root
            for letter in term:
                node = node.setdefault(letter, {})
            node.setdefault("", set()).add(ends)
    return root


def mistakes(word: str, term: str) -> int:
    """0 if the two are equal, 1 if one mistake tells them apart, else ``FAR``."""
    if word == term:
        return 0
    start = len(commonprefix([word, term]))
    a, b = word[start:], term[start:]
    one = a[1:] == b[1:] or a[1:] == b or a == b[1:] or (a[:2] == b[1::-1] and a[2:] == b[2:])
    return 1 if one else int(FAR)


def match(trie: dict, words: pa.Array) -> np.ndarray:
    """Per word 0 if it is a term or begins with a stem, 1 if it is one mistake from a word, else ``FAR``."""
    found = np.full(len(words), FAR)
    if not len(words) or not trie:
        return found
    table, lengths = letters(words)

    def walk(node: dict, depth: int, rows: np.ndarray, states: np.ndarray, before: np.ndarray, previous: str) -> None:
        # states[:, b] is the distance between the term so far and the first depth + b - 1 letters of the word;
        # before holds the states without the term's previous letter.
        for ends in node.get("", ()):
            if ends == "stem":
                exact = (states[:, 1] == 0) & (lengths[rows] >= depth)
                found[rows[exact]] = 0
            else:
                band = lengths[rows] - depth + 1
                own = np.where((band >= 0) & (band <= 2), states[np.arange(len(rows)), np.clip(band, 0, 2)], FAR)
                if depth < FUZZY_FROM:
                    own = np.where((own > 0) & ((band != 1) | (depth < FUZZY_FROM - 1)), FAR, own)
                found[rows] = np.minimum(found[rows], np.where(own <= 1, own, FAR))
        for letter, below in node.items():
            if not letter:
                continue
            new, last = np.empty_like(states), np.full(len(rows), FAR)
            for b in range(3):
                place = depth + b - 1
                hit = table[rows, place] == ord(letter) if 0 <= place <= LONGEST else np.zeros(len(rows), bool)
                cost = states[:, b] + ~hit if place >= 0 else np.full(len(rows), FAR)
                cost = np.minimum(cost, states[:, b + 1] + 1 if b < 2 else FAR)
                if previous and 1 <= place <= LONGEST:
                    swapped = (table[rows, place] == ord(previous)) & (table[rows, place - 1] == ord(letter))
                    cost = np.where(swapped, np.minimum(cost, before[:, b] + 1), cost)
                last = np.minimum(np.minimum(cost, last + 1), FAR).astype(np.int8)
                new[:, b] = last
            alive = new.min(1) <= 1
            if alive.any():
                walk(below, depth + 1, rows[alive], new[alive], states[alive], letter)

    start = np.tile(np.array([FAR, 0, 1], np.int8), (len(words), 1))
    walk(trie, 0, np.arange(len(words)), start, start, "")
    if trie[None]:
        for row in np.flatnonzero(lengths >= LONGEST).tolist():
            word = words[row].as_py()
            for term in {t for end in (word[:END], word[-END:]) for t in trie[None].get(end, ())}:
                found[row] = min(found[row], mistakes(word, term))
    return found
