"""Token ids in bit-packed binary files, with offsets for random access.

Every id takes the fewest bits that hold the vocabulary's largest id. A file holds blocks of BLOCK_IDS
ids, then a footer of little-endian arrays: byte offset of each block, document ids, whether each is
known (1) or null (0), and the number of ids up to the end of each document. The last 40 bytes name the
format, bits per id and the lengths of these arrays. A block unpacks with a few numpy calls, and any
range of ids can be read by loading only its blocks.

Files hold documents in ascending id order, one file per range of ids. A task writes under a name of its
own and reports it in a manifest, so a task that is lost or run twice leaves no wrong data behind.
"""

import struct
import uuid
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendline.llm.tables import read_table, record_batch, staged
from trendline.llm.tokens import WordEncoder, tokenizer_path
from trendline.session import new_run_folder

BLOCK_IDS = 65_536
FORMAT = b"TOKBITS1"
TAIL = "<8s4q"
END_ID = 1
MANIFEST = [("path", pa.string()), ("part", pa.int32()), ("docs", pa.int64()), ("ids", pa.int64())]
DOCUMENTS = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]


def pack_bits(ids, width):
    """ids as bytes of width bits each, lowest bits first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_bits(data, width, count):
    """The count ids (uint32) that pack_bits wrote to data."""
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", count).astype("<u4")
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little").reshape(count, width)
    whole = np.zeros((count, 32), np.uint8)
    whole[:, :width] = bits
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


def _open(path):
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def write_file(path, documents, width):
    """Write (doc_id, ids) pairs; returns how many documents and ids the file holds."""
    system, place = _open(path)
    offsets, doc_ids, known, ends, waiting, total, held = [], [], [], [], [], 0, 0
    with system.open_output_stream(place) as out:
        def write(ids):
            offsets.append(out.tell())
            out.write(pack_bits(ids, width))

        for doc_id, ids in documents:
            doc_ids.append(doc_id or 0)
            known.append(doc_id is not None)
            total += len(ids)
            ends.append(total)
            waiting.append(ids)
            held += len(ids)
            if held >= BLOCK_IDS:
                ids = np.concatenate(waiting)
                for i in range(0, held - BLOCK_IDS + 1, BLOCK_IDS):
                    write(ids[i:i + BLOCK_IDS])
                waiting, held = [ids[held - held % BLOCK_IDS:]], held % BLOCK_IDS
        if held:
            write(np.concatenate(waiting))
        for values, kind in ((offsets, "<i8"), (doc_ids, "<i8"), (known, "u1"), (ends, "<i8")):
            out.write(np.array(values, kind).tobytes())
        out.write(struct.pack(TAIL, FORMAT, width, len(offsets), len(ends), total))
    return len(ends), total


class TokenFile:
    """Random access to one file; `block(i)` gives the ids of a block, `ids(start, stop)` any range."""

    def __init__(self, path):
        system, place = _open(path)
        self.file = system.open_input_file(place)
        tail = struct.calcsize(TAIL)
        size = self.file.size()
        name, self.width, blocks, docs, self.total = struct.unpack(TAIL, self.file.read_at(tail, size - tail))
        if name != FORMAT:
            raise ValueError(f"not a token file: {path}")
        footer = self.file.read_at(8 * blocks + 17 * docs, size - tail - 8 * blocks - 17 * docs)
        self.offsets = np.frombuffer(footer, "<i8", blocks)
        self.doc_ids = np.frombuffer(footer, "<i8", docs, 8 * blocks)
        self.known = np.frombuffer(footer, "u1", docs, 8 * (blocks + docs))
        self.ends = np.frombuffer(footer[8 * blocks + 9 * docs:], "<i8", docs)

    def block(self, i):
        count = min(BLOCK_IDS, self.total - i * BLOCK_IDS)
        return unpack_bits(self.file.read_at((count * self.width + 7) // 8, int(self.offsets[i])), self.width, count)

    def ids(self, start, stop):
        first = start // BLOCK_IDS
        found = [self.block(i) for i in range(first, -(-stop // BLOCK_IDS))]
        return np.concatenate(found or [np.zeros(0, "<u4")])[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]


@cache
def _encoder(path):
    return WordEncoder(path, keeps_space=False)


def _writer(folder, tokenizer, end_id):
    def write(batches):
        from pyspark import TaskContext
        encode = _encoder(tokenizer)
        width = max(1, (encode.tokenizer.get_vocab_size() - 1).bit_length())
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.tokens"
        docs = ((d.as_py(), np.append(encode(t.as_py()), np.uint32(end_id)))
                for batch in batches for d, t in zip(batch.column(0), batch.column(1)))
        count, total = write_file(path, docs, width)
        yield record_batch(MANIFEST, [[path], [part], [count], [total]])
    return write


def write_token_files(docs, folder, tokenizer, end_id=END_ID):
    """Encode docs (doc_id, text) into files under folder; returns the manifest, one row per file.

    A null text counts as empty and still takes its end id. Null ids come first, equal ids stay together.
    The manifest has each file's part, documents, ids, and `start`, the ids in all files before it.
    """
    spark = docs.sparkSession
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
               .sortWithinPartitions("doc_id"))
    files = staged(ordered.mapInArrow(_writer(folder, tokenizer, end_id), "path string, part int, docs long, ids long"),
                   "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)    # one row per file
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def _summaries(batches):
    """Per document of each file: where its ids start, how many there are, and their checksum."""
    for batch in batches:
        for path, base in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            file = TokenFile(path)
            sums, at, done, crc = np.zeros(len(file.ends), np.int64), 0, 0, 0
            for i in range(len(file.offsets)):
                ids = file.block(i)
                upto = done + len(ids)
                while at < len(sums) and file.ends[at] <= upto:
                    sums[at] = crc32(ids[:file.ends[at] - done].tobytes(), crc)
                    ids, done, crc, at = ids[file.ends[at] - done:], int(file.ends[at]), 0, at + 1
                crc, done = crc32(ids.tobytes(), crc), upto
            starts = np.concatenate([[0], file.ends[:-1]]) if len(sums) else file.ends
            yield record_batch(DOCUMENTS, [pa.array(file.doc_ids, mask=file.known == 0), starts + base,
                                           file.ends - starts, sums])


def read_documents(manifest):
    """One row per document, read from the files of a manifest: doc_id, start, n_tokens, ids_crc32."""
    files = manifest.select("path", "start")
    return (files.repartition(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
            .mapInArrow(_summaries, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_files(spark, folder):
    """Write all documents as packed token files and read them back."""
    manifest = write_token_files(read_table(spark, folder, "documents"), new_run_folder(spark, "token-files"),
                                 tokenizer_path("word_bpe_49k.json"))
    return read_documents(manifest)
