"""Literal versions of the corpus operators, for a few small rows."""

import re


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def repeated_bytes(texts, length):
    """For each text the bytes that lie in a string of ``length`` bytes that also starts elsewhere."""
    starts = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            starts.setdefault(text[at : at + length], []).append((i, at))
    gone = [bytearray(len(text)) for text in texts]
    for places in starts.values():
        if len(places) > 1:
            for i, at in places:
                gone[i][at : at + length] = b"\1" * length
    return gone


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(texts, size, percent):
    """The smallest id that each id reaches over links between similar sets."""
    sets = {i: shingles(text, size) for i, text in texts.items()}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {i: (len(sets[i]), least[i]) for i in sets}


def benchmark_hits(text, items, window=13):
    """Words of a text, those inside a window of some item, and the items with one."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    words, hit, found = split(text), set(), set()
    for item, body in items:
        own = split(body)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[i : i + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)
