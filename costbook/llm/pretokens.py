"""Encodes the pre-tokens of whole text columns, each distinct one once.

A tokenizer never merges across the borders between pre-tokens, so the tokens
of a text are those of its pre-tokens. Natural text repeats most of its words:
every distinct pre-token of a block is encoded once, and those already encoded
by the same worker process are looked up in a table of bounded size.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costbook.llm.words import hash_spans, text_bytes

CACHE_WORDS = 2_000_000
ENCODE_AT_ONCE = 2_000
#: White space by its Unicode property.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WITH_SPACE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
#: Texts in which white space doesn't simply stand between two words.
UNUSUAL = r"[ \n][ \n]|[\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
MARK = "\x1f"


def split_keeping_space(texts: pa.Array, specials: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Pieces of each text that start before a space or at a line break, and each piece's text.

    A byte-level tokenizer that joins one space to the following word cuts at
    all of these places. `specials` are strings that it takes out of a text
    before it cuts.
    """
    unusual = pc.match_substring_regex(texts, UNUSUAL)
    plain = pc.if_else(unusual, "", texts)
    parts = pc.split_pattern(pc.replace_substring(pc.replace_substring(plain, " ", f"{MARK} "), "\n", f"{MARK}\n{MARK}"), MARK)
    owner = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
    pieces = parts.flatten()
    rare = np.flatnonzero(unusual.to_numpy(zero_copy_only=False))
    if len(rare):
        taken_out = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else re.compile("(?!)")
        found = [[p for part in taken_out.split(texts[int(i)].as_py()) for p in ([part] if part in specials else WITH_SPACE.findall(part))] for i in rare]
        pieces = pa.concat_arrays([pieces, pa.array([p for x in found for p in x], pa.string())])
        owner = np.r_[owner, np.repeat(rare, [len(x) for x in found])]
    return pieces, owner


def split_dropping_space(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between spaces and line breaks, in order, and each word's text."""
    parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    return parts.flatten(), np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))


class WordEncoder:
    """Token ids of single pre-tokens by a tokenizer file, with the latest ones kept.

    Words that only differ in capitals or in a comma or full stop at the end
    are encoded once, if the tokenizer lower-cases or parts them itself.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.lowers = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.parts = splitter is not None and all(len(splitter.pre_tokenize_str(x)) == 3 for x in ("a,a", " a, a", "Z,Z", "a.a", " a. a", "Z.Z"))
        self.comma = self.tokenizer.encode(",", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = np.zeros(0, np.int32)
        self.offsets = np.zeros(1, np.int64)
        #: Hashes of the words in ascending order, and the place of each.
        self.hashes, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, words: pa.Array, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Keeps words that weren't known; returns their places."""
        place = len(self.words) + np.arange(len(words))
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes, self.order = np.insert(self.hashes, at, hashes[order]), np.insert(self.order, at, place[order])
        self.ids = np.concatenate([self.ids, ids])
        self.offsets = np.r_[self.offsets, self.offsets[-1] + np.cumsum(sizes)]
        self.words = pa.concat_arrays([self.words, words])
        return place

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row by the tokenizer, and how many each word has."""
        ids, sizes = [np.zeros(0, np.int32)], []
        for at in range(0, len(words), ENCODE_AT_ONCE):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(words.slice(at, ENCODE_AT_ONCE).to_pylist(), add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.array([i for x in found for i in x], np.int32))
        return np.concatenate(ids), np.array(sizes, np.int64)

    def encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters only, which are encoded as lists with commas."""
        lists = [",".join(words.slice(at, ENCODE_AT_ONCE).to_pylist()) + "," for at in range(0, len(words), ENCODE_AT_ONCE)]
        ids = np.concatenate([np.array(self.tokenizer.encode_batch_fast([x], add_special_tokens=False)[0].ids, np.int32) for x in lists])
        comma = ids == self.comma[0]
        return ids[~comma], np.diff(np.flatnonzero(comma), prepend=-1) - 1

    def stems(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Each word as two others with the same ids in a row; the second is a sign or empty."""
        stem, sign = words, pa.repeat("", len(words))
        if self.parts:
            ends = pc.match_substring_regex(words, "[A-Za-z][.,]$")
            stem = pc.if_else(ends, pc.utf8_slice_codeunits(words, 0, -1), words)
            sign = pc.if_else(ends, pc.utf8_slice_codeunits(words, -1), "")
        if self.lowers:
            stem = pc.ascii_lower(stem)
        for special in self.specials:  # these are taken out of a text as they are written
            whole = pc.match_substring(words, special, ignore_case=True)
            stem, sign = pc.if_else(whole, words, stem), pc.if_else(whole, "", sign)
        return stem, sign

    def look_up(self, words: pa.Array) -> np.ndarray:
        """The place in `offsets` of each of some distinct words, after encoding those not known yet."""
        data, border = text_bytes(words)
        hashes = hash_spans(data, border[:-1], border[1:])
        place, known = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        if len(self.words):
            place = self.order[np.minimum(np.searchsorted(self.hashes, hashes), len(self.words) - 1)]
            known = pc.equal(self.words.take(pa.array(place)), words).to_numpy(zero_copy_only=False)
        if known.all():
            return place
        stem, sign = self.stems(words)
        plain = pc.equal(stem, words).to_numpy(zero_copy_only=False)
        joined = np.zeros(len(words), bool)
        if self.parts and len(self.comma) == 1:
            joined = pc.match_substring_regex(words, "^ ?[A-Za-z]+$").to_numpy(zero_copy_only=False)
        for alike, encode in ((joined, self.encode_joined), (~joined, self.encode)):
            new = np.flatnonzero(~known & plain & alike)
            if len(new):
                chosen = words.take(pa.array(new))
                place[new] = self.add(chosen, hashes[new], *encode(chosen))
        new = np.flatnonzero(~known & ~plain)
        if len(new):
            both = pa.concat_arrays([x.take(pa.array(new)) for x in (stem, sign)]).dictionary_encode()
            parts = self.look_up(both.dictionary)[both.indices.to_numpy()].reshape(2, -1).T.ravel()
            ids, sizes = self.ids_at(parts)
            place[new] = self.add(words.take(pa.array(new)), hashes[new], ids, sizes.reshape(-1, 2).sum(1))
        return place

    def ids_at(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at these places in a row, and how many each has."""
        start, sizes = self.offsets[place], np.diff(self.offsets)[place]
        at = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.ids[at], sizes

    def places(self, pieces: pa.Array) -> np.ndarray:
        """The place of every piece, repeated ones included."""
        if len(self.words) > CACHE_WORDS:
            self.forget()
        coded = pieces.dictionary_encode()
        return self.look_up(coded.dictionary)[coded.indices.to_numpy()]

    def counts(self, pieces: pa.Array) -> np.ndarray:
        """How many tokens each piece has."""
        place = self.places(pieces)
        return np.diff(self.offsets)[place]

    def tokens(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each piece has."""
        return self.ids_at(self.places(pieces))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
