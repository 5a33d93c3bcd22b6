"""Texts cut where byte-level BPE tokenizers cut them, each distinct piece looked up once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import regex

# The split pattern of byte-level BPE tokenizers, and an equal, faster form
# for texts whose characters all lie in plain Latin ranges.
_SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_LATIN_SPLIT = re.compile(r"""'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
_NOT_LATIN = re.compile("[\x1c-\x1f²³¹¼-¾]|[^\x00-ɏ]")
# A single space between two words always starts a piece.
_WORD_GAP = re.compile(r"(?<=\S)(?= \S)")

#: Characters of text held as pieces at once, and distinct pieces remembered by a worker.
GROUP_CHARS = 2_000_000
KNOWN_PIECES = 1_500_000


def split_pieces(text: str) -> list[str]:
    """The pieces of ``text`` that merges never cross."""
    return (_SPLIT if _NOT_LATIN.search(text) else _LATIN_SPLIT).findall(text)


def sections(text: str, size: int = GROUP_CHARS) -> Iterator[str]:
    """``text`` in sections of about ``size`` characters whose pieces are those of the whole text."""
    start = 0
    while len(text) - start > size:
        gap = _WORD_GAP.search(text, start + size)
        if not gap:
            break
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


class PieceCodes:
    """Looks texts up piece by piece; ``encode`` turns new distinct pieces into their values.

    ``specials`` are strings that a tokenizer takes as one token wherever
    they occur; the text between them is split by itself.  At most
    ``KNOWN_PIECES`` values are kept, so memory is bounded for any corpus.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], specials: dict[str, object]):
        self._encode = encode
        self._specials = specials
        self._cut = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
        self._known: dict[str, object] = dict(specials)

    def _pieces(self, text: str) -> list[str]:
        if self._cut is None or not any(s in text for s in self._specials):
            return split_pieces(text)
        out: list[str] = []
        for part in self._cut.split(text):
            out += [part] if part in self._specials else split_pieces(part)
        return out

    def values(self, texts: Iterable[str | None]) -> Iterator[tuple[int, list]]:
        """(index of the text, values of its pieces), a long text in several parts, in order."""
        group: list[tuple[int, list[str]]] = []
        held = 0
        for i, text in enumerate(texts):
            for part in sections(text or ""):
                group.append((i, self._pieces(part)))
                held += len(part)
                if held >= GROUP_CHARS:
                    yield from self._look_up(group)
                    group, held = [], 0
        yield from self._look_up(group)

    def _look_up(self, group: list[tuple[int, list[str]]]) -> Iterator[tuple[int, list]]:
        known = self._known
        fresh = list(set().union(*(pieces for _, pieces in group)).difference(known))
        known.update(zip(fresh, self._encode(fresh)))
        for i, pieces in group:
            yield i, list(map(known.__getitem__, pieces))
        # The first pieces seen are the frequent ones; once there are enough, later ones are not kept.
        for piece in fresh[max(0, KNOWN_PIECES - len(known) + len(fresh)) :]:
            del known[piece]
