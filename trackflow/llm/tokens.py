"""Token ids of whole texts, computed inside Spark tasks."""

from __future__ import annotations

import functools
import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

# separates words that are encoded together; a control character that texts hardly hold
_MARK = "\x01"
_PLAIN_MARK = "|"  # the same between plain words
# in texts without other signs than these, lower-casing changes no token
_UNUSUAL = re.compile("[^\x00-\u024f\u2000-\u206f]")
_END_OF_WORD = re.compile(r"(?<=[^\W_])(?=[.,]\s)")
# texts on which word-wise and whole encoding must agree before words are encoded apart
_PLAIN_PROBE = "the quick brown fox jumps over a lazy dog while zebras xylograph unquestionably ĉiuĵaŭde été über"
_PROBES = ("so!! &&& (really)... 'no' ", "one two", "One,  two\nthree.", "it's 12 o'clock \n (now) ", "Été naïve 你好 x")


def default_tokenizer() -> str:
    """Path of the tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TextEncoder:
    """Encodes texts with a tokenizer file of the tokenizers library, without special tokens.

    Some tokenizers drop white space and case, so a word's ids do not depend on
    its neighbours.  For those (tested on a few probes) each distinct word is
    encoded once and remembered.  About ``max_words`` words are kept; those not
    met for longest are forgotten first.  Other tokenizers encode every text as
    a whole.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        self._tokenizer = Tokenizer.from_file(path)
        self.id_bytes = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._dtype = np.dtype("<u2" if self.id_bytes == 2 else "<u4")
        self._max_words = max_words
        self._known: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}
        mark = self._ids(_MARK)
        self._mark = mark[0] if len(mark) == 1 else None
        lowers = self._ids(_PLAIN_PROBE) == self._ids(_PLAIN_PROBE.title())
        self._by_word = lowers and self._mark is not None and all(
            self._ids(text) == [i for word in text.split() for i in self._ids(word)]
            for text in _PROBES)
        # plain words in lower case need no normalising, which takes half the time
        self._plain = Tokenizer.from_file(path)
        self._plain.normalizer = normalizers.Sequence([])
        self._plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        plain_mark = self._plain.encode(_PLAIN_MARK, add_special_tokens=False).ids
        probe = self._plain.encode(_PLAIN_PROBE, add_special_tokens=False).ids
        self._plain_mark = plain_mark[0] if len(plain_mark) == 1 else None
        self._plain_differs = self._plain_mark is None or probe != self._ids(_PLAIN_PROBE)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self._dtype).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as packed little-endian integers of ``id_bytes`` bytes."""
        if not self._by_word:
            return [self._pack(self._ids(text)) for text in texts]
        if 2 * len(self._known) > self._max_words:
            self._older, self._known = self._known, {"": b""}
        simplified = pa.array([self._simplified(text).replace("\n", " ") for text in texts], pa.string())
        split = pc.split_pattern(simplified, " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = set(words).difference(self._known)
        recalled = new.intersection(self._older)
        self._known.update((word, self._older[word]) for word in recalled)
        self._learn(new - recalled)
        return self._spelled(list(map(self._known.__getitem__, words)), coded.indices.to_numpy(),
                             split.offsets.to_numpy())

    def _spelled(self, packed: list[bytes], words: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Ids of texts from the packed ids of distinct words, their numbers in order, and where texts end."""
        ids = np.frombuffer(b"".join(packed), self._dtype)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // self.id_bytes
        lengths = sizes[words]
        after = np.cumsum(lengths)
        first = (np.cumsum(sizes) - sizes)[words] - (after - lengths)
        spelled = ids[np.repeat(first, lengths) + np.arange(len(first) and after[-1])].tobytes()
        cuts = (np.concatenate([[0], after])[ends - ends[0]] * self.id_bytes).tolist()
        return [spelled[start:end] for start, end in zip(cuts, cuts[1:])]

    def _simplified(self, text: str) -> str:
        """The text in lower case, with stops and commas set apart, so that fewer words differ."""
        if self._plain_differs or _UNUSUAL.search(text):
            return text
        return _END_OF_WORD.sub(" ", text.lower())

    def _learn(self, words: set[str]) -> None:
        """Encode new words; the marks that end a plain word are a token run of their own."""
        plain, cores, tails = [], [], []
        for word in words:
            core = word.rstrip(string.punctuation)
            if _is_plain(core):
                plain.append(word)
                cores.append(core.lower())
                tails.append(word[len(core):])
        new = set(cores).difference(self._known)
        others = words.difference(plain).union(tails).difference(self._known)
        if self._plain_differs:
            others |= new
        else:
            self._encode_words(self._plain, list(new), _PLAIN_MARK, self._plain_mark)
        for word in [word for word in others if _MARK in word]:
            self._known[word] = self._pack(self._ids(word))
            others.remove(word)
        self._encode_words(self._tokenizer, list(others), _MARK, self._mark)
        known = self._known
        for word, core, tail in zip(plain, cores, tails):
            known[word] = known[core] + known[tail] if tail else known[core]

    def _encode_words(self, tokenizer: Tokenizer, words: list[str], mark: str, mark_id: int,
                      words_per_text: int = 20, texts_at_once: int = 50) -> None:
        """Encode words that do not hold the mark, many at a time, and cut the ids at the marks."""
        together = words_per_text * texts_at_once
        for at in range(0, len(words), together):
            group = words[at:at + together]
            texts = [f" {mark} ".join(group[i:i + words_per_text]) + f" {mark}"
                     for i in range(0, len(group), words_per_text)]
            encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.array([i for part in encoded for i in part.ids], self._dtype)
            packed, start = ids.tobytes(), 0
            for word, end in zip(group, np.flatnonzero(ids == mark_id).tolist(), strict=True):
                self._known[word] = packed[start * self.id_bytes:end * self.id_bytes]
                start = end + 1


def _is_plain(word: str) -> bool:
    """Whether a word has Latin letters only, which lower-casing alone normalises."""
    return word.isalpha() and (word.isascii() or (max(word) < "\u0250" and "\u0130" not in word))


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept by a Python worker from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)


def slices(batch, text_bytes: int = 1 << 20):
    """Cut an Arrow batch into parts of about that size, so that few texts are Python objects at a time.

    Afterwards the memory of earlier batches, which Arrow would keep, is handed back.
    """
    rows = max(1, text_bytes * batch.num_rows // max(1, batch.nbytes))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()


def unencoded_slices(batches, text_bytes: int = 1 << 20):
    """The slices of all batches of a task that encodes nothing.

    Its Python worker may have encoded texts before.  The encoder with its words
    is forgotten first, as it would take memory from this task for nothing.
    """
    text_encoder.cache_clear()
    for batch in batches:
        yield from slices(batch, text_bytes)
