"""From raw documents to packed training sequences: identify, deduplicate, mix, pack.

Each stage takes (spark, docs, folder), works on all rows that the stage before it kept and returns a
DataFrame, which `run` writes to the cluster's shared folder and reads back for the next stage.
"""

from trendline.llm import language_id, mixing, packing, simhash
from trendline.llm.tables import read_table, staged
from trendline.llm.tokens import tokenizer_path


def identify_language(spark, docs, folder):
    """Documents whose language can be told; the model learns from the labelled rows of docs."""
    return language_id.keep_identified(spark, docs, language_id.training_rows(docs))


def drop_near_duplicates(spark, docs, folder):
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def mix_sources(spark, docs, folder):
    """Documents in training order, repeated or left out so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark, docs, folder):
    """The place of every piece of every document in sequences of at most 2048 tokens."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark, folder):
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
