"""Token counts of documents under a unigram vocabulary, without producing the tokens.

The best segmentation of a pre-token is found by dynamic programming over its characters, and the state
after a prefix depends on that prefix alone. So the distinct pre-tokens of a batch are walked as a trie,
in sorted order: a shared prefix is computed once, and each pre-token's count is read at its terminal.
"""

import math
import os
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from trendline.llm.tables import read_table
from trendline.llm.tokens import tokenizer_path

MARK = "▁"
TEXT_AT_ONCE = 4_000_000


def load_scores(path):
    """{piece: log probability} of a sentencepiece vocabulary.

    A BPE vocabulary lists pieces by how early they were merged, which follows their frequency, but holds
    no probabilities; they are taken to fall with the rank as in Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    norm = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - norm for rank, piece in enumerate(pieces, 1)}


def count_tokens(words, scores, longest):
    """{word: tokens in its most probable segmentation}. A character outside the vocabulary counts as its
    UTF-8 bytes. Of equally probable segmentations the one with fewer tokens counts."""
    unknown = min(scores.values(), default=0.0) - 10
    found, last = {}, ""
    best, tokens = [0.0], [0]                  # the state after each prefix of the current path in the trie
    for word in sorted(words):
        shared = len(os.path.commonprefix((last, word)))
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "replace"))
            top, fewest = best[end - 1] + unknown * size, tokens[end - 1] + size
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or score == top and tokens[start] + 1 < fewest:
                        top, fewest = score, tokens[start] + 1
            best.append(top)
            tokens.append(fewest)
        found[word], last = tokens[-1], word
    return found


def token_count(spark, scores):
    """A column function: text -> number of tokens; 0 for null, empty and blank texts."""
    shared = spark.sparkContext.broadcast((scores, max(map(len, scores), default=1)))    # one vocabulary

    def count(texts: pa.Array) -> pa.Array:
        scores, longest = shared.value
        totals = []

        def flush(words_of):
            known = count_tokens(set().union(*words_of), scores, longest)
            totals.extend(sum(known[w] * n for w, n in words.items()) for words in words_of)

        held, size = [], 0
        for text in texts:
            text = text.as_py() or ""
            held.append(Counter(MARK + word for word in text.split()))
            size += len(text)
            if size > TEXT_AT_ONCE:
                flush(held)
                held, size = [], 0
        if held:
            flush(held)
        return pa.array(totals, pa.int64())

    return F.arrow_udf(count, "long")


def document_token_counts(spark, folder):
    """Words and unigram tokens of every document."""
    scores = load_scores(tokenizer_path("piece_bpe_32k.model"))
    return read_table(spark, folder, "documents").select(
        "doc_id", "source", token_count(spark, scores)("text").alias("n_tokens"))
