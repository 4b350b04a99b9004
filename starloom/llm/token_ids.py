"""Token ids of whole texts, equal to the tokenizers library's own.

Byte-pair vocabularies split a text into words before they merge, and no token
crosses a split.  Natural text repeats its words, so a worker sends each
distinct word through the library once, remembers its ids, and puts a text's
ids together from those of its words with vectorised look-ups.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORDS_KEPT = 1_500_000
"""Distinct words that a worker remembers before it starts anew; a million take about 50 MB."""

WORDS_A_CALL = 500

# Other white space next to a space: the words around it can't be told apart
# from the space alone, so such a text is encoded in one piece.
_MIXED_SPACE = r"[\s\x0b\x{85}\p{Z}\x00] |\x00"

# Line breaks that may belong to one token with their neighbours.
_JOINED_BREAK = r"\n\n\n|\n\n\z|[\t\r\f\x0b\x1c-\x1f\x{85}\p{Z}]\n|\n[\t\r\f\x0b\x1c-\x1f\x{85}\p{Z}]"


def _places_of(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places from each start on, as many as its size, in a row."""
    ends = np.cumsum(sizes)
    return np.repeat((starts - ends + sizes).astype(np.int32), sizes) + np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)


class TextEncoder:
    """Encodes texts with one tokenizers file and ends each with ``end_id``."""

    def __init__(self, path: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.end = np.array([end_id], dtype="<u4")
        spaced, plain = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("a  b", "a b"))
        self.keeps_spaces = spaced != plain
        self.separator = "\n" if self.keeps_spaces else " | "
        self.separator_ids = self._ids(["\n" if self.keeps_spaces else "|"])[0]
        self.tails = {x: np.frombuffer(ids, "<u4")[0] for x, ids in zip(".,", self._ids([".", ","]), strict=True)}
        self._forget()

    def _forget(self) -> None:
        """Start without words.  A word's ids lie in the pool from its start."""
        self.known = pa.array([], pa.string())
        self.starts, self.sizes, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _spelled(self, word: str) -> str:
        """The word as it stands in a text: after a space, unless it begins the text."""
        if not self.keeps_spaces:
            return word
        return word[1:] if word[:1] == "\0" else f" {word}"

    def _spelled_ids(self, words: list[str]) -> list[bytes]:
        """Ids of new words, many to a call, told apart by a separator's id."""
        found: dict[str, bytes] = {}
        plain = [w for w in words if w and self.separator.strip(" ") not in w and not w[-1].isspace()]
        others = sorted(set(words) - set(plain))
        found.update(zip(others, self._ids([self._spelled(w) for w in others]), strict=True))
        groups = [plain[i : i + WORDS_A_CALL] for i in range(0, len(plain), WORDS_A_CALL)]
        joined = [self.separator.join(map(self._spelled, g)) for g in groups]
        mark = np.frombuffer(self.separator_ids, dtype="<u4")[0]
        for group, ids in zip(groups, self._ids(joined), strict=True):
            at = np.flatnonzero(np.frombuffer(ids, dtype="<u4") == mark) * 4
            if len(at) != len(group) - 1:
                found.update(zip(group, self._ids([self._spelled(w) for w in group]), strict=True))
                continue
            starts, ends = [0, *(at + 4).tolist()], [*at.tolist(), len(ids)]
            found.update((w, ids[a:b]) for w, a, b in zip(group, starts, ends, strict=True))
        return [found[w] for w in words]

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where distinct words stand among the known ones; new ones are learned."""
        if len(self.known) > WORDS_KEPT:
            self._forget()
        at = pc.index_in(words, value_set=self.known)
        if at.null_count:
            new = words.filter(pc.is_null(at))
            ids = self._spelled_ids(new.to_pylist())
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            places = len(self.known) + np.arange(len(new))
            self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.pool = np.concatenate([self.pool, np.frombuffer(b"".join(ids), "<u4")])
            self.known = pa.concat_arrays([self.known, new])
            missing = at.is_null().to_numpy(zero_copy_only=False)
            at = pc.fill_null(at, 0).to_numpy().astype(np.int64)
            at[missing] = places
            return at
        return at.to_numpy().astype(np.int64)

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and how many each has.

        A full stop or comma after a letter is a token of its own.
        """
        tailed = pc.match_substring_regex(words, r"\p{L}[.,]\z")
        stems = pc.if_else(tailed, pc.utf8_slice_codeunits(words, 0, -1), words).dictionary_encode()
        at = self._places(stems.dictionary)[stems.indices.to_numpy()]
        tailed = tailed.to_numpy(zero_copy_only=False)
        sizes = self.sizes[at] + tailed
        ids = self.pool[np.minimum(_places_of(self.starts[at], sizes), len(self.pool) - 1)]
        stops = pc.ends_with(words, ".").to_numpy(zero_copy_only=False)[tailed]
        ids[np.cumsum(sizes)[tailed] - 1] = np.where(stops, self.tails["."], self.tails[","])
        return ids, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one entry more than texts).

        A null text counts as empty; every text ends with the end id.
        """
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if self.keeps_spaces:
            mixed = pc.match_substring_regex(texts, _MIXED_SPACE)
            if pc.any(mixed).as_py():
                return self._encode_mixed(texts, mixed)
            apart = pc.replace_substring(texts, "\n", " \0\n \0")
            texts = pc.binary_join_element_wise("\0", pc.if_else(pc.match_substring_regex(texts, _JOINED_BREAK), texts, apart), "")
        else:
            texts = pc.replace_substring(texts, "\n", " ")
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        pool, sizes = self._of_words(words.dictionary)
        pool, sizes = np.append(pool, self.end), np.append(sizes, 1)
        first = np.cumsum(sizes) - sizes
        stops = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64))
        order = np.insert(words.indices.to_numpy(), stops, len(sizes) - 1)
        taken = sizes[order]
        ends = np.cumsum(taken)
        return pool[_places_of(first[order], taken)], np.concatenate([[0], ends[stops + np.arange(len(stops))]]).astype(np.int64)

    def _encode_mixed(self, texts: pa.Array, mixed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with the marked texts encoded in one piece each."""
        ids, starts = self.encode(pc.if_else(mixed, "", texts))
        parts = [ids[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
        at = np.flatnonzero(mixed.to_numpy(zero_copy_only=False))
        for i, whole in zip(at, self._ids(texts.take(pa.array(at)).to_pylist()), strict=True):
            parts[i] = np.append(np.frombuffer(whole, dtype="<u4"), self.end)
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)], dtype=np.int64)


@lru_cache(maxsize=2)
def text_encoder(path: str, end_id: int) -> TextEncoder:
    """The worker's encoder for a file; it keeps its words from task to task."""
    return TextEncoder(path, end_id)
