"""Token ids of whole text columns: distinct words are encoded once, their ids are put together with NumPy.

The tokenizer must drop white space, lower-case all letters and treat runs of letters, single digits and runs of other
characters independently, as ``word_bpe`` vocabularies do.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that are encoded at a time.
SLICE_BYTES = 8_000_000
#: Words of letters that are given to the tokenizer as one text.
JOINED_WORDS = 64
#: Words whose ids an encoder remembers; with more, it keeps those of the current texts only.
REMEMBERED_WORDS = 500_000
#: Words that can be cut before they are normalised: Latin characters that stay one character each, no apostrophe.
SIMPLE_WORD = r"^[\x00-\x26\x28-\x7F\x{C0}-\x{12F}\x{131}-\x{24F}]*$"
#: What the tokenizer sets apart from runs of letters.
OTHER_PARTS = r"(\p{N}|[^\p{L}\p{N}]+)"


def runs(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``begin, begin + 1, ...`` of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordEncoder:
    """Encodes lists of words into one array of ids and the number of ids of each word."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_file(tokenizer_file)
        self.full.encode_special_tokens = True
        self.plain = Tokenizer(self.full.model)  # for lower-case ASCII letters, which need no other step
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.full.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[code for token, code in vocabulary.items() if token.endswith("</w>")]] = True
        self.known = pa.array([], pa.large_string())
        self.known_ids, self.known_lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes = [code.ids for code in self.full.encode_batch_fast(words, add_special_tokens=False)]
        return (np.fromiter((i for ids in codes for i in ids), np.uint32), np.fromiter(map(len, codes), np.int64, len(codes)))

    def letters(self, tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of letters, many at a time; where the tokenizer sees other words in such a text, one by one."""
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        groups = [words[at:at + JOINED_WORDS] for at in range(0, len(words), JOINED_WORDS)]
        for group, code in zip(groups, tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            own = np.array(code.ids, np.uint32)
            sizes = np.diff(np.flatnonzero(self.ends_word[own]), prepend=-1)
            if len(sizes) != len(group):
                own, sizes = self.each(group)
            ids.append(own)
            lengths.append(sizes)
        return np.concatenate(ids), np.concatenate(lengths)

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct words, ASCII letters in lower case; only those that are not remembered go through the tokenizer."""
        at = pc.index_in(words, value_set=self.known)
        missing = at.is_null()
        new = words.filter(missing)
        ids, lengths = self.new_words(new)
        order = at.fill_null(0).to_numpy().astype(np.int64)
        order[missing.to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.known_ids, self.known_lengths = np.concatenate([self.known_ids, ids]), np.concatenate([self.known_lengths, lengths])
        ids, lengths = _reordered(self.known_ids, self.known_lengths, order)
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.known_ids, self.known_lengths = words, ids, lengths
        return ids, lengths

    def new_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        alone = pc.utf8_is_alpha(words)
        kinds = [(pc.and_(alone, pc.string_is_ascii(words)), functools.partial(self.letters, self.plain)),
                 (pc.and_not(alone, pc.string_is_ascii(words)), functools.partial(self.letters, self.full)),
                 (pc.invert(alone), self.each)]
        order, ids, lengths = [], [], []
        for chosen, encode in kinds:
            order.append(np.flatnonzero(chosen.to_numpy(zero_copy_only=False)))
            own, sizes = encode(words.filter(chosen).to_pylist())
            ids.append(own)
            lengths.append(sizes)
        return _reordered(np.concatenate(ids), np.concatenate(lengths), np.argsort(np.concatenate(order)))


def _reordered(ids: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of items ``order``, where item i has ``lengths[i]`` of ``ids``, and their numbers."""
    begins = np.cumsum(lengths) - lengths
    return ids[runs(begins[order], lengths[order])], lengths[order]


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer_file)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a text column, each of about ``limit`` bytes or one text, with the place of their first row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def document_ids(texts: pa.Array, tokenizer_file: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, ``end_id`` after each, and the bounds of each text in it.

    Null and empty texts consist of ``end_id`` alone.
    """
    from pricewise.llm.token_ids import word_encoder  # the worker's own module keeps the encoder

    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    firsts = split.offsets.to_numpy()
    words = split.flatten().dictionary_encode()
    lower = pc.ascii_lower(words.dictionary)
    cut = pc.and_not(pc.match_substring_regex(lower, SIMPLE_WORD), pc.utf8_is_alpha(lower))
    spaced = pc.replace_with_mask(lower, cut, pc.replace_substring_regex(lower.filter(cut), OTHER_PARTS, r" \1 "))
    split = pc.ascii_split_whitespace(spaced)
    parts = split.flatten().dictionary_encode()
    ids, lengths = word_encoder(tokenizer_file).words(parts.dictionary)
    which = parts.indices.to_numpy()
    ids, lengths = _reordered(ids, lengths, which)  # of all parts of all distinct words
    ends = np.concatenate([[0], np.cumsum(lengths)])[split.offsets.to_numpy()]
    ids, lengths = _reordered(ids, np.diff(ends), words.indices.to_numpy())  # of all words of all texts
    bounds = np.concatenate([[0], np.cumsum(lengths)])[firsts - firsts[0]]
    return np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))
