"""Vocabularies that spell bytes as printable characters, and the words their tokenizers start from."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa

#: Stand for the end of a text and for a special token within it; no text can contain them.
TEXT_END, SPECIAL = "\ud800", "\ud801"
_OTHER, _LETTER, _DIGIT, _SPACE, _MARK, _UNKNOWN = range(6)


def byte_characters() -> str:
    """The character that stands for each byte: itself if it is visible, else the next one from U+0100."""
    visible = {b for first, last in ((0x21, 0x7E), (0xA1, 0xAC), (0xAE, 0xFF)) for b in range(first, last + 1)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in visible else next(others)) for b in range(256))


def token_bytes(entries: list[str]) -> list[bytes]:
    """The bytes that vocabulary entries spell."""
    table = {ord(c): b for b, c in enumerate(byte_characters())}
    return [entry.translate(table).encode("latin-1") for entry in entries]


class WordSplitter:
    """Cuts texts into the words that a byte-level tokenizer never merges across.

    A word is a run of letters, of digits or of other signs, with a space before it if there is one,
    an English contraction such as 's, or white space. The kinds of characters beyond ASCII are asked of the
    tokenizer itself, once a character, so both always use the same Unicode version.
    """

    def __init__(self, tokenizer):
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._kinds = np.full(0x110000, _UNKNOWN, dtype=np.uint8)
        self._kinds[[ord(TEXT_END), ord(SPECIAL)]] = _MARK

    def _kind(self, character: str) -> int:
        for kind, sign in ((_LETTER, "a"), (_DIGIT, "1"), (_OTHER, "!")):
            if len(self._pieces(sign + character)) == 1:
                return kind
        return _SPACE

    def characters(self, joined: str) -> tuple[np.ndarray, np.ndarray]:
        """The code point and kind of every character."""
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        kinds = self._kinds[codes]
        new = np.unique(codes[kinds == _UNKNOWN])
        if len(new):
            self._kinds[new] = [self._kind(chr(c)) for c in new]
            kinds = self._kinds[codes]
        return codes, kinds

    def units(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        """Texts in one string, each after a space, and the units in it: start, end and text.

        A unit begins with a plain space that follows no other white space. Tokens of neither byte-level nor
        space-marking vocabularies reach over its ends, so it can be encoded by itself.
        """
        joined = "".join([" " + text for text in texts])
        codes, kinds = self.characters(joined)
        first = np.cumsum([0, *[len(text) + 1 for text in texts]])
        begins = codes == 0x20
        begins[1:] &= kinds[:-1] != _SPACE
        begins[first[:-1]] = True
        start = np.flatnonzero(begins)
        return joined, start, np.append(start[1:], len(codes)), np.searchsorted(first, start, side="right") - 1

    def words(self, texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        """All texts in one string, its code points, and the start and end of every word or mark.

        Each text is closed by TEXT_END. A null is an empty text.
        """
        joined = "".join([(text or "") + TEXT_END for text in texts.to_pylist()])
        for content in self._special:
            joined = joined.replace(content, SPECIAL)
        codes, kinds = self.characters(joined)
        begins = np.ones(len(codes) + 4, dtype=bool)
        begins[1 : len(codes)] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _MARK)
        # The last white space before a word stands alone, or belongs to the word if it is a plain space.
        before = np.flatnonzero((kinds[:-1] == _SPACE) & (kinds[1:] < _SPACE))
        begins[before] = True
        begins[before[codes[before] == 0x20] + 1] = False
        quote = np.flatnonzero((codes[:-2] == ord("'")) & begins[: max(len(codes) - 2, 0)])
        first, second = codes[quote + 1], codes[quote + 2]
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            found = quote[(first == ord(ending[0])) & ((len(ending) == 1) | (second == ord(ending[-1])))]
            begins[found + 1] = False
            begins[found + 1 + len(ending)] = True
        start = np.flatnonzero(begins[: len(codes)])
        return joined, codes, start, np.append(start[1:], len(codes))


class PairMerges:
    """The merges of a byte-pair vocabulary, applied to many words at once."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        ids, merges = model["vocab"], [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        left, right = (np.array([ids[m[side]] for m in merges], dtype=np.int64) for side in (0, 1))
        pairs = left << 32 | right
        self._order = np.argsort(pairs)
        self._pairs = pairs[self._order]
        self._merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        self._none = len(merges)
        self._byte_ids = np.array([ids[c] for c in byte_characters()], dtype=np.int64)
        ends = [(a[-1], b[0]) for a, b in zip(*(token_bytes([m[side] for m in merges]) for side in (0, 1)))]
        #: Whether any merge can join two parts where these two bytes meet.
        self._joins = np.zeros((256, 256), dtype=bool)
        self._joins[tuple(zip(*ends))] = True

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._order[at], self._none)

    def count(self, words: list[bytes]) -> np.ndarray:
        """How many tokens each word has.

        In every round each word applies the merge of lowest rank among its pairs, wherever it occurs.
        """
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        counts = np.zeros(len(words), dtype=np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        last = np.ones(len(data), dtype=bool)
        last[:-1] = (word[1:] != word[:-1]) | ~self._joins[data[:-1], data[1:]]
        symbols = self._byte_ids[data]
        rank = np.full(len(data), self._none, dtype=np.int64)
        inner = np.flatnonzero(~last)
        rank[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            begins = np.flatnonzero(np.append(True, last[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(symbols))))
            done = lowest == self._none
            if done.any():
                counts += np.bincount(word[done], minlength=len(words))
                word, last, symbols, rank, lowest = (x[~done] for x in (word, last, symbols, rank, lowest))
            merge = np.flatnonzero(rank == lowest)
            # Where a symbol repeats, its pairs overlap: of those in a row, every second one is left out.
            run = np.append(True, np.diff(merge) > 1)[: len(merge)]
            merge = merge[(merge - np.maximum.accumulate(np.where(run, merge, 0))) % 2 == 0]
            symbols[merge] = self._merged[rank[merge]]
            last[merge] = last[merge + 1]
            stays = np.ones(len(symbols), dtype=bool)
            stays[merge + 1] = False
            merge -= np.arange(len(merge))
            word, last, symbols, rank = (x[stays] for x in (word, last, symbols, rank))
            rank[merge[last[merge]]] = self._none
            before = merge[merge > 0] - 1
            changed = np.concatenate([merge, before])
            changed = changed[~last[changed]]
            rank[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        return counts
