"""Encoding whole texts with a tokenizer file, each distinct word only once per task."""

import os
import re
import string

import numpy as np

#: Words in each of an encoder's two caches, unless told otherwise: that in use and the one before it.
CACHED_WORDS = 1_000_000
#: How byte-level vocabularies write a blank.
BLANK = "Ġ"
DOUBLE_SPACE = re.compile(r"\s\s")
INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(name, folder=None):
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """ids of a text, equal to encoding it whole, from cached ids of its words.

    keeps_space says that the vocabulary has words with their leading blank (byte-level BPE): such a text
    is only cut before single blanks between two visible characters, where its split pattern always cuts.
    Otherwise white space only separates words, and a text is cut at ASCII white space.
    """

    def __init__(self, path, keeps_space, cached_words=None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"    # Spark runs one task per core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keeps_space, self.cached_words = keeps_space, cached_words or CACHED_WORDS
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        #: Whether a token begins with a blank (keeps_space), else whether it ends a run of letters or marks.
        self.at_edge = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.at_edge[[i for token, i in self.tokenizer.get_vocab().items()
                      if (token.startswith(BLANK) if keeps_space else suffix and token.endswith(suffix))]] = True
        self.cache, self.before = {}, {}

    def _encoded(self, words):
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in found]

    def _alone(self, words):
        return self._encoded([" " + w if self.keeps_space else w for w in words])

    def _joined(self, words, runs):
        """ids of words without white space, encoded as one text and cut again. Word i has runs[i] edges."""
        data = self._encoded(["".join(" " + w for w in words)])[0]
        edges = np.flatnonzero(self.at_edge[np.frombuffer(data, np.uint32)])
        if len(edges) != sum(runs):       # lower case may turn one letter into a letter and a mark
            return self._alone(words)
        ends = np.append(edges[1:], len(data) // 4) if self.keeps_space else edges[np.cumsum(runs) - 1] + 1
        ends = (4 * ends).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _runs(self, text):
        """How many edges a word has that can be joined with others; 0 for words to encode alone."""
        if self.keeps_space:
            return int(" " not in text)
        stem = text.rstrip(string.punctuation)
        return 1 + (len(stem) < len(text)) if stem.isalpha() else 0

    def _learn(self, words):
        """Put words into the cache, from the one before it where they are known there."""
        self.cache.update((w, self.before[w]) for w in words if w in self.before)
        new = [(w, w if self.keeps_space else w.decode()) for w in words if w not in self.cache]
        new = [(word, text, self._runs(text)) for word, text in new]
        joined, alone = [w for w in new if w[2]], [w for w in new if not w[2]]
        if joined:
            keys, texts, runs = zip(*joined)
            self.cache.update(zip(keys, self._joined(texts, runs)))
        if alone:
            self.cache.update(zip([w[0] for w in alone], self._alone([w[1] for w in alone])))

    def __call__(self, text):
        """uint32 ids of the text."""
        if not text:
            return np.zeros(0, np.uint32)
        if len(self.cache) > self.cached_words:
            self.cache, self.before = {}, self.cache
        if self.keeps_space:
            words = (INNER_SPACE.split if DOUBLE_SPACE.search(text) else lambda t: t.split(" "))(text)
            if words[0] == "" or words[-1] == "":        # a blank at either end belongs to its neighbour
                words = INNER_SPACE.split(text)
            first, words = self._encoded(words[:1]), words[1:]
        else:
            data = text.encode()
            # a combining mark may join the small letter before it but not the capital
            if self.ignores_case and b"\xcc" not in data and b"\xcd" not in data:
                data = data.lower()
            first, words = [], data.split()
        new = {w for w in words if w not in self.cache}
        if new:
            self._learn(new)
        return np.frombuffer(b"".join(first + [self.cache[w] for w in words]), np.uint32)
