"""Scoring texts with a hierarchical Pitman-Yor language model of words.

Each word is a context with a Chinese restaurant of its own, where the words that follow it are the
dishes. All these restaurants share one parent, whose customers are their tables, and the parent's base
gives every word, and all unseen words together, the same probability. Gibbs sampling seats all
customers anew in each sweep; the predictive probabilities of every restaurant are averaged over the last samples.

Words are 64-bit hashes. Pairs are dealt to groups of about equal size by their context, those of a frequent
context also by their word, and travel as packed arrays: a context is written once for all its words. So the number
of groups grows with the corpus, not their size. What pairs need to know of their words comes from a table of words.

A pair seen once has one table whatever happens, so only repeated pairs are sampled. The probability of
a word w after u is  p(w) * b(u) * (1 + seen(u, w)): p is the parent's probability and b the share that u
leaves to it. A text's score is the sum over its pairs of the logarithm of these, found in the group of each pair.

A text ends with an end mark, which is also the context of its first word. Null texts count as empty.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trendline.llm.tables import id_remainder, read_table, record_batch
from trendline.session import Stages

#: Hash of the end mark.
END = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text hashed at once, few enough for a processor cache.
BYTES_AT_ONCE = 200_000
STRENGTH = 1.0
#: Sampling sweeps: those left out of the averages and those averaged.
BURN_IN, SAMPLES = 1, 2
#: Customers of a dish up to which its tables are drawn from their exact distribution.
EXACT = 128
#: Tokens of a group of pairs, and those packed at once; a packed number has 22 bits for each word and 20 for the text.
TOKENS_A_GROUP, TOKENS_AT_ONCE, TEXTS_AT_ONCE = 1_000_000, 1 << 20, 1 << 20
#: Ranges of context hashes whose sizes decide the groups.
CELLS = 4096
#: Parts in which pairs get their probabilities and texts their scores, so that less is on disk at a time.
PARTS = 2

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_random = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
#: A random number for each byte, the same for both cases of A-Z.
BYTE_VALUES = _random[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
BASE = 0x5851F42D4C957F2D


@lru_cache(4)
def _powers(length):
    """BASE and its inverse to the powers 1, 2, ... length."""
    return [np.full(length, base, np.uint64).cumprod() for base in (BASE, pow(BASE, -1, 1 << 64))]


def word_hashes(data):
    """(hashes, starts) of the words of some UTF-8 bytes: a polynomial of their bytes modulo 2^64."""
    codes = np.frombuffer(data + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[codes], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(1 << len(codes).bit_length())
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[codes] * powers[:len(codes)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts], starts


def _pieces(texts):
    """(document, bytes, whether it ends there): texts over BYTES_AT_ONCE are cut at white space."""
    for at, text in enumerate(texts):
        text = text.as_py() or b""
        while len(text) > BYTES_AT_ONCE:
            spaces = np.flatnonzero(SPACE[np.frombuffer(text, np.uint8)])
            if not len(spaces):
                break
            cut = int(spaces[max(0, np.searchsorted(spaces, BYTES_AT_ONCE) - 1)]) + 1
            yield at, text[:cut], False
            text = text[cut:]
        yield at, text, True


def token_groups(texts):
    """(documents, contexts, words) of all tokens of binary texts, in groups of bounded size."""
    before = np.array([END])

    def group(held):
        nonlocal before
        document, data, closed = map(list, zip(*held))
        hashes, starts = word_hashes(b" ".join(data))
        offsets = np.cumsum([0] + [len(d) + 1 for d in data[:-1]])
        piece = np.searchsorted(offsets, starts, "right") - 1
        marks = np.concatenate([[0], np.cumsum(closed)])
        words = np.full(len(hashes) + marks[-1], END)
        owner = np.empty(len(words), np.int64)
        place = np.arange(len(hashes)) + marks[piece]
        words[place], owner[place] = hashes, np.array(document)[piece]
        last = np.flatnonzero(closed)
        owner[np.searchsorted(piece, last, "right") + marks[last]] = np.array(document)[last]
        contexts = np.concatenate([before, words[:-1]])[:len(words)]
        before = words[-1:] if len(words) else before
        return owner, contexts, words

    held, size = [], 0
    for piece in _pieces(texts):
        held.append(piece)
        size += len(piece[1])
        if size > BYTES_AT_ONCE:
            yield group(held)
            held, size = [], 0
    if held:
        yield group(held)


def _mixed(*columns):
    """One well-spread 64-bit number for each row of some columns."""
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = (total ^ column.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        total ^= total >> np.uint64(29)
    return total


def _order(values):
    """What argsort gives for unsigned hashes, several times faster: places are sorted within the hashes' last bits."""
    bits = np.uint64(len(values).bit_length())
    keys = values >> bits << bits | np.arange(len(values), dtype=np.uint64)
    keys.sort()
    order = (keys & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    ordered = values[order]
    return np.argsort(values) if (ordered[1:] < ordered[:-1]).any() else order


def _numbered(values):
    """(number of each value among the distinct ones, the distinct values in order)."""
    order = _order(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    numbers = np.empty(len(values), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return numbers, ordered[new]


def _starts(*columns):
    """Where a new row begins in columns whose equal rows are neighbours."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _lengths(starts, total):
    return np.diff(starts, append=total).astype(np.int32)


def _packed(values):
    """The bytes of some numbers, first bytes first: the many zero bytes of small numbers compress well so."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _unpacked(data, kind):
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


class PairGroups:
    """Which group a pair belongs to, from the number of tokens in each range of context hashes."""

    def __init__(self, sizes):
        self.first, self.parts = np.zeros(CELLS, np.int64), np.ones(CELLS, np.int64)
        group, held = 0, 0
        for cell, size in enumerate(sizes):
            if held and held + size > TOKENS_A_GROUP:
                group, held = group + 1, 0
            self.first[cell] = group
            self.parts[cell] = max(1, -(-size // TOKENS_A_GROUP))
            group += int(self.parts[cell]) - 1
            held += size if self.parts[cell] == 1 else TOKENS_A_GROUP
        self.count = group + 1

    def of(self, contexts, words):
        cell = _cells(contexts)
        group, parts = self.first[cell], self.parts[cell]
        split = np.flatnonzero(parts > 1)
        group[split] += (_mixed(words[split]) % parts[split].astype(np.uint64)).astype(np.int64)
        return group


def _cells(contexts):
    return (contexts // np.uint64((1 << 64) // CELLS)).astype(np.int64)


def _cell_sizes(batches):
    sizes = np.zeros(CELLS, np.int64)
    for batch in batches:
        for _, contexts, _ in token_groups(batch.column("text")):
            sizes += np.bincount(_cells(contexts), minlength=CELLS)
    yield record_batch([("cell", pa.int32()), ("n", pa.int64())], [np.arange(CELLS), sizes])


BLOCK = [("group", pa.int32()), ("first_row", pa.int64()), ("text_rows", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("contexts", pa.binary()),
         ("spans", pa.binary()), ("words", pa.binary()), ("repeats", pa.binary()), ("texts", pa.binary()),
         ("n", pa.binary())]
BLOCK_COLUMNS = ("group int, first_row long, text_rows binary, doc_ids array<long>, contexts binary, spans binary, words binary, "
                 "repeats binary, texts binary, n binary")


def _token_runs(batches):
    """(first context, words, their rows, first rows and doc_ids of the texts) of as many texts as can be packed at once."""
    held, tokens, first = [], 0, 0

    def run():
        before, words, rows, starts, ids = zip(*held)
        return before[0], np.concatenate(words), np.concatenate(rows), np.concatenate(starts), sum(ids, [])

    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE // 2):
            batch = whole.slice(at, TEXTS_AT_ONCE // 2)
            numbers = batch.column("row").to_numpy()
            for owner, contexts, words in token_groups(batch.column("text")):
                if not len(words):
                    continue
                rows, texts = numbers[owner], owner[_starts(owner)]
                if held and (tokens + len(words) >= TOKENS_AT_ONCE or rows[-1] - first >= TEXTS_AT_ONCE):
                    yield run()
                    held, tokens = [], 0
                first = first if held else rows[0]
                held.append((contexts[0], words, rows, numbers[texts], batch.column("doc_id").take(pa.array(texts)).to_pylist()))
                tokens += len(words)
    if held:
        yield run()


def _blocks(groups, part=None):
    """A function that packs the pairs of texts (row, doc_id, text) by group; part: only of the groups of that part.

    The texts of a pair are kept where there is a part, as their row's distance from the first row. The first
    block of a run of texts also has their ids.
    """
    def pack(batches):
        for before, words, rows, text_rows, doc_ids in _token_runs(batches):
            first = rows[0]
            numbers, distinct = _numbered(np.append(before, words))
            key = (numbers[:-1] << 42 | numbers[1:] << 20).view(np.uint64)
            if part is not None:
                wanted = groups.of(distinct[numbers[:-1]], words) % PARTS == part
                key = (key | (rows - first).view(np.uint64))[wanted]
            key.sort()
            at = _starts(key)
            n, key = _lengths(at, len(key)), key[at]
            context = distinct[(key >> np.uint64(42)).astype(np.int64)]
            word = distinct[(key >> np.uint64(20) & np.uint64((1 << 22) - 1)).astype(np.int64)]
            text = (key & np.uint64(TEXTS_AT_ONCE - 1)).astype(np.uint32)
            group = groups.of(context, word)
            order = np.argsort(group, kind="stable")
            edges = np.append(_starts(group[order]), len(order))
            ids = (None, None) if part is None else (_packed(text_rows - first), doc_ids)
            for start, end in zip(edges[:-1], edges[1:]):
                own = order[start:end]
                pairs = _starts(context[own], word[own])
                contexts = context[own][pairs]
                runs = _starts(contexts)
                yield record_batch(BLOCK, [[x] for x in (
                    group[own[0]], first, *ids, _packed(contexts[runs]), _packed(_lengths(runs, len(pairs))),
                    _packed(word[own][pairs]), _packed(_lengths(pairs, len(own))),
                    None if part is None else _packed(text[own]), _packed(n[own]))])
                ids = None, None
    return pack


PAIRS = [("group", pa.int32()), ("repeated", pa.bool_()), ("size", pa.int64()), ("twice", pa.int64()),
         ("contexts", pa.binary()), ("spans", pa.binary()), ("words", pa.binary()), ("n", pa.binary()),
         ("tables", pa.binary()), ("tables_sum", pa.binary())]
PAIR_COLUMNS = ("group int, repeated boolean, size long, twice long, contexts binary, spans binary, words binary, "
                "n binary, tables binary, tables_sum binary")


def _pair_row(group, context, word, n=None, tables=None, tables_sum=None):
    """One packed row of pairs whose equal contexts are neighbours; pairs without n were seen once."""
    runs = _starts(context)
    numbers = [None if x is None else _packed(x.astype(np.int32)) for x in (n, tables, tables_sum)]
    return record_batch(PAIRS, [[x] for x in (
        group, n is not None, len(word), 0 if n is None else int((n == 2).sum()), _packed(context[runs]),
        _packed(_lengths(runs, len(word))), _packed(word), *numbers)])


def _pair_arrays(row):
    """(context, word, n, tables, tables_sum) of a packed row of pairs."""
    word = _unpacked(row["words"], np.uint64)
    context = np.repeat(_unpacked(row["contexts"], np.uint64), _unpacked(row["spans"], np.int32))
    return context, word, *(np.ones(len(word), np.int64) if row[c] is None else _unpacked(row[c], np.int32).astype(np.int64)
                            for c in ("n", "tables", "tables_sum"))


def _count_pairs(blocks):
    """The blocks of one group as two packed rows: pairs seen once, and the others."""
    context, word, n = [], [], []
    for row in blocks.to_pylist():
        context.append(np.repeat(_unpacked(row["contexts"], np.uint64), _unpacked(row["spans"], np.int32)))
        word.append(_unpacked(row["words"], np.uint64))
        n.append(_unpacked(row["n"], np.int32))
    context, word, n = map(np.concatenate, (context, word, n))
    order = _order(_mixed(context, word))
    context, word = context[order], word[order]
    at = _starts(context, word)
    n, context, word = np.add.reduceat(n[order].astype(np.int64), at), context[at], word[at]
    order = _order(context)
    context, word, n = context[order], word[order], n[order]
    group, once = blocks.column("group")[0].as_py(), n == 1
    return pa.Table.from_batches([_pair_row(group, context[once], word[once]),
                                  _pair_row(group, context[~once], word[~once], n[~once])])


@lru_cache
def seating_weights(discount):
    """Row n: log of the summed weights of all seatings of n customers at 1, 2, ... tables, up to EXACT customers."""
    rows = np.full((EXACT + 1, EXACT + 1), -np.inf)
    rows[1, 1] = 0.0
    tables = np.arange(1, EXACT + 1)
    for n in range(1, EXACT):
        joining = np.log(np.maximum(n - discount * tables, 1e-300))
        rows[n + 1, 1:] = np.logaddexp(rows[n, 1:] + joining, rows[n, :-1])
    return rows


def table_moments(customers, opening, discount):
    """Mean and variance of the number of tables of dishes with many customers, by saddle point."""
    wanted, x = np.log(customers / opening), np.full(len(customers), -50.0)
    for _ in range(50):
        share = 1 / (1 + np.exp(-np.clip(x, -700, 700)))
        step = wanted + np.logaddexp(0, -x) - (1 - discount) * np.logaddexp(0, x)
        x = x + step / (1 - discount * share)
    odds = np.exp(np.minimum(x, 300))
    spread = 1 + (1 - discount) * odds
    tables = opening / discount * -np.expm1(-discount * np.logaddexp(0, x))
    mean = tables + (1 - discount) ** 2 * (odds / spread) * ((1 + odds) / spread)
    return np.clip(mean, 1, customers), np.maximum(tables - customers / spread, 0)


def draw_tables(customers, opening, discount, keys):
    """A number of tables for each dish, all of its customers seated anew.

    t tables have the weight opening ** t times that of all seatings at t tables. Up to EXACT customers the
    draw is from these weights; above, from a binomial distribution with their mean and variance. keys make
    the random numbers, so a repeated task seats alike.
    """
    drawn = np.ones(len(customers), np.int64)
    chance = _mixed(keys) / 2.0 ** 64
    small = np.flatnonzero(customers <= EXACT)
    order = small[np.argsort(customers[small], kind="stable")]
    for rows in np.split(order, np.flatnonzero(np.diff(customers[order])) + 1):
        for at in range(0, len(rows), 10_000):
            part = rows[at:at + 10_000]
            n = int(customers[part[0]])
            weights = seating_weights(discount)[n, 1:n + 1] + np.log(opening[part])[:, None] * np.arange(1, n + 1)
            ends = np.exp(weights - weights.max(1, keepdims=True)).cumsum(1)
            drawn[part] += (ends[:, :-1] <= chance[part, None] * ends[:, -1:]).sum(1)
    large = np.flatnonzero(customers > EXACT)
    more, variance = table_moments(customers[large].astype(float), opening[large], discount)
    more = np.maximum(more - 1, 1e-12)
    trials = np.ceil(more / np.clip(1 - variance / more, 1e-6, 1)).astype(np.int64)
    for at, count, share in zip(large.tolist(), trials.tolist(), (more / trials).tolist()):
        drawn[at] += np.random.default_rng(int(keys[at])).binomial(count, min(1.0, share))
    return np.minimum(drawn, customers)


def _weight_noise(shape, keys):
    """Gamma variables of the given shapes over their means, by the cube of a normal one."""
    first, second = ((_mixed(keys, np.full(len(keys), i)) + 0.5) / 2.0 ** 64 for i in (1, 2))
    normal = np.sqrt(-2 * np.log(np.clip(first, 1e-18, 1))) * np.cos(2 * np.pi * second)
    return np.maximum(1 - 1 / (9 * shape) + normal / (3 * np.sqrt(shape)), 1e-3) ** 3


def _start_tables(n, discount):
    """n customers take about n ** discount tables where every table is new; half of that is close for most pairs."""
    return np.maximum(1, np.floor(n ** discount / 2 + 0.5)).astype(np.int64)


def _by_word(pairs, count):
    """Rows (group, key, n, followers, uses): for each word of a group its customers and tables as a context, and its
    tables as a dish. count gives the tables of the pairs of a packed row."""
    schema = [("group", pa.int32()), ("key", pa.int64()), ("n", pa.int64()), ("followers", pa.int64()), ("uses", pa.int64())]

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                context, word, n, *tables = _pair_arrays(row)
                numbers, keys = _numbered(np.append(context, word))
                as_context, as_word = np.split(numbers, 2)
                tables = count(row, n, *tables)
                sums = [np.bincount(role, values, len(keys)).astype(np.int64)
                        for role, values in ((as_context, n), (as_context, tables), (as_word, tables))]
                yield record_batch(schema, [np.full(len(keys), row["group"]), keys.view(np.int64), *sums])

    return pairs.mapInArrow(run, "group int, key long, n long, followers long, uses long")


def _parent_seats(discount, seats, share, sweep):
    """A function that seats the parent's customers (column customers) anew, all dishes having the same share."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.column("customers").to_numpy()
            context, sweeps = np.zeros(len(n), np.uint64), np.full(len(n), sweep)
            opening = (STRENGTH + discount * seats) * share * _weight_noise(
                np.full(len(n), STRENGTH / discount + seats), _mixed(context, sweeps))
            tables = np.ones(len(n), np.int64)
            more = np.flatnonzero(n > 1)
            keys = _mixed(context, batch.column("key").to_numpy(), sweeps)
            tables[more] = draw_tables(n[more], opening[more], discount, keys[more])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables)], names=[*batch.schema.names, "seats"])
    return run


def _lookup(keys):
    """A function that gives the place of words among keys, all of which it has."""
    order = _order(keys)
    ordered = keys[order]
    return lambda words: order[np.searchsorted(ordered, words)]


def _reseated(discount, sweep):
    """A function that gives the pairs of a group new tables, from its words' followers and p.

    Given a gamma variable for each context, its dishes are independent, so all can be drawn at once.
    """
    def run(pairs, words):
        rows = []
        if words.num_rows:
            place = _lookup(words.column("key").to_numpy().view(np.uint64))
            followers, p = words.column("followers").to_numpy(), words.column("p").to_numpy()
        for row in pairs.to_pylist():
            context, word, n, _, total = _pair_arrays(row)
            if not len(word):
                continue
            total = total if row["tables_sum"] is not None else np.zeros(len(word), np.int64)
            own, sweeps = followers[place(context)], np.full(len(word), sweep)
            opening = (STRENGTH + discount * own) * p[place(word)] * _weight_noise(
                STRENGTH / discount + own, _mixed(context, sweeps))
            tables = draw_tables(n, opening, discount, _mixed(context, word, sweeps))
            rows.append(_pair_row(row["group"], context, word, n, tables, total + (tables if sweep >= BURN_IN else 0)))
        return pa.Table.from_batches(rows, pa.schema(PAIRS))
    return run


def _discount(once, twice):
    """The discount that the numbers of dishes with one and with two customers suggest."""
    return min(0.99, max(0.05, once / (once + 2 * twice))) if once else 0.5


def _to_groups(groups):
    """A function that sends each word (key, n, p, b) to all groups that may hold pairs after it."""
    def run(batches):
        for batch in batches:
            cell = _cells(batch.column("key").to_numpy().view(np.uint64))
            parts = groups.parts[cell]
            at = np.repeat(np.arange(len(cell)), parts)
            part = np.arange(len(at)) - np.repeat(np.cumsum(parts) - parts, parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups.first[cell[at]] + part, pa.int32()), *(c.take(pa.array(at)) for c in batch.columns)],
                names=["group", *batch.schema.names])
    return run


MODEL = [("group", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("shares", pa.binary()),
         ("contexts", pa.binary()), ("spans", pa.binary()), ("words", pa.binary()), ("seen", pa.binary())]
MODEL_COLUMNS = ("group int, keys binary, counts binary, shares binary, contexts binary, spans binary, words binary, "
                 "seen binary")


def _probabilities(discount):
    """A function that joins the pairs of a group with the probabilities of its words to a row of the model."""
    def run(pairs, words):
        key = words.column("key").to_numpy().view(np.uint64)
        n, p, b = (words.column(c).to_numpy() for c in ("n", "p", "b"))
        place = _lookup(key)
        own = np.flatnonzero(words.column("is_context").to_numpy())
        columns = [_pair_arrays(row) for row in pairs.to_pylist()]
        context, word, customers, _, tables = (np.concatenate(c) for c in zip(*columns)) if columns else (
            np.empty(0, np.uint64), np.empty(0, np.uint64), *np.empty((3, 0), np.int64))
        tables = np.where(customers == 1, 1.0, tables / SAMPLES)
        at = place(context) if len(context) else np.empty(0, np.int64)
        over = b[at] * p[place(word)] if len(word) else np.empty(0)
        seen = ((customers - discount * tables) / (STRENGTH + n[at]) / over).astype(np.float32)
        order = _order(context)
        runs = _starts(context[order])
        return pa.Table.from_batches([record_batch(MODEL, [[x] for x in (
            words.column("group")[0].as_py(), _packed(key[own]), _packed(n[own]), _packed(np.log10(p[own] * b[own])),
            _packed(context[order][runs]), _packed(_lengths(runs, len(order))), _packed(word[order]),
            _packed(seen[order]))])])
    return run


def _unpack_pairs(batches):
    schema = [("context", pa.int64()), ("word", pa.int64()), ("seen", pa.float64())]
    for batch in batches:
        for row in batch.to_pylist():
            context = np.repeat(_unpacked(row["contexts"], np.int64), _unpacked(row["spans"], np.int32))
            yield record_batch(schema, [context, _unpacked(row["words"], np.int64),
                                        _unpacked(row["seen"], np.float32).astype(float)])


class PitmanYorModel:
    """words (key, n, p, b) and pairs (context, word, seen), with the totals behind the probabilities.

    ``packed`` has a row for each group of pairs.
    """

    def __init__(self, words, packed, groups, tokens, vocabulary, unseen):
        self.words, self.packed, self.groups = words, packed, groups
        self.tokens, self.vocabulary = tokens, vocabulary
        self.unseen = unseen                    # probability of all unseen words together

    @property
    def pairs(self):
        return self.packed.mapInArrow(_unpack_pairs, "context long, word long, seen double")


def _numbered_texts(docs, doc_id):
    return docs.select(F.monotonically_increasing_id().alias("row"), doc_id.cast("long").alias("doc_id"),
                       F.col("text").cast("binary").alias("text"))


def fit(texts):
    """A PitmanYorModel of the column text of texts, all of them."""
    stages, zero = Stages(texts.sparkSession), F.lit(0)
    sizes = np.zeros(CELLS, np.int64)
    for cell, n in (texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(_cell_sizes, "cell int, n long")
                    .groupBy("cell").agg(F.sum("n")).collect()):          # at most CELLS rows
        sizes[cell] = n
    groups = PairGroups(sizes.tolist())
    pairs = stages.put("pairs", _numbered_texts(texts, F.lit(0)).mapInArrow(_blocks(groups), BLOCK_COLUMNS)
                       .groupBy("group").applyInArrow(_count_pairs, PAIR_COLUMNS))
    once, seated = pairs.where("not repeated"), pairs.where("repeated")
    discount = _discount(*pairs.agg(F.coalesce(F.sum(F.when(~F.col("repeated"), F.col("size"))), zero),
                                    F.coalesce(F.sum("twice"), zero)).first())
    words = stages.put("words", _by_word(pairs, lambda row, n, *_: np.where(n == 1, 1, 0)).groupBy("key").agg(
        *(F.sum(c).alias(c) for c in ("n", "followers", "uses"))).withColumn("p_sum", F.lit(0.0)))
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), zero), F.count("key")).first()
    # words seen once stay as they are: one customer at one table of the parent, the same p for all
    single, alone = words.where("n = 1"), words.where("n = 1").count()
    words, single_p = words.where("n > 1"), 0.0
    unseen, seats = 0.0, vocabulary
    for sweep in range(BURN_IN + SAMPLES):
        parts = stages.put("parts", _by_word(seated, lambda row, n, tables, _: (
            _start_tables(n, discount) if row["tables"] is None else tables)))
        own, more = words.columns[1:], parts.columns[3:]
        now = stages.put("customers", words.withColumns({f"more_{c}": zero.cast("long") for c in more}).unionByName(
            parts.select("key", *(F.col(c).alias(f"more_{c}") for c in more)), allowMissingColumns=True)
            .groupBy("key").agg(*(F.sum(c).alias(c) for c in own),
                                F.sum(F.coalesce("followers", zero) + F.col("more_followers")).alias("all_followers"),
                                F.sum(F.coalesce("uses", zero) + F.col("more_uses")).alias("customers")))
        once_there, twice_there = now.agg(*(F.count_if(F.col("customers") == i) for i in (1, 2))).first()
        parent_discount = _discount(once_there + alone, twice_there)
        now = stages.put("seats", now.mapInArrow(
            _parent_seats(parent_discount, seats, 1 / (vocabulary + 1), sweep),
            "key long, n long, followers long, uses long, p_sum double, all_followers long, customers long, seats long"))
        customers, seats = now.agg(F.coalesce(F.sum("customers"), zero), F.coalesce(F.sum("seats"), zero)).first()
        customers, seats = customers + alone, seats + alone
        base = (STRENGTH + parent_discount * seats) / (vocabulary + 1)
        p = (F.col("customers") - parent_discount * F.col("seats") + base) / (STRENGTH + customers)
        asked = parts.select("group", "key").join(now.select("key", F.col("all_followers").alias("followers"), p.alias("p")), "key")
        seated = stages.put("seated", seated.groupBy("group").cogroup(asked.groupBy("group")).applyInArrow(
            _reseated(discount, sweep), PAIR_COLUMNS))
        sampled = sweep >= BURN_IN
        if sampled:
            unseen += base / (STRENGTH + customers) / SAMPLES
            single_p += (1 - parent_discount + base) / (STRENGTH + customers)
        words = now.select("key", "n", "followers", "uses", (F.col("p_sum") + (p if sampled else 0.0)).alias("p_sum"))
    # the sampled tables of a pair and the followers of its context must be of one seating
    followers = _by_word(seated, lambda row, n, _, total: total).groupBy("key").agg(F.sum("followers").alias("more"))
    followers = F.col("followers") + F.coalesce("more", zero) / SAMPLES, followers
    words = words.unionByName(single.withColumn("p_sum", F.lit(single_p)))
    words = stages.put("word-probabilities", words.join(followers[1], "key", "left").select(
        "key", "n", (F.col("p_sum") / SAMPLES).alias("p"),
        ((STRENGTH + discount * followers[0]) / (STRENGTH + F.col("n"))).alias("b")))
    stages.drop("parts", "customers", "seats", "words")
    packed = None
    for part in range(PARTS):
        own = F.col("group") % PARTS == part
        counts = once.unionByName(seated).where(own)
        needed = _words_of(counts).join(words, "key").select("group", "key", "n", "p", "b", F.lit(False).alias("is_context"))
        contexts = words.mapInArrow(_to_groups(groups), "group int, key long, n long, p double, b double").where(own)
        told = contexts.withColumn("is_context", F.lit(True)).unionByName(needed)
        rows = stages.put(f"model-{part}", counts.groupBy("group").cogroup(told.groupBy("group")).applyInArrow(
            _probabilities(discount), MODEL_COLUMNS))
        packed = rows if packed is None else packed.unionByName(rows)
    stages.drop("pairs", "seated")
    return PitmanYorModel(words, packed, groups, tokens, vocabulary, unseen or 1.0)


def _words_of(pairs):
    """The distinct words (group, key) that follow another in the pairs of each packed row."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys = _numbered(_unpacked(row["words"], np.uint64))[1]
                yield record_batch([("group", pa.int32()), ("key", pa.int64())],
                                   [np.full(len(keys), row["group"]), keys.view(np.int64)])
    return pairs.mapInArrow(run, "group int, key long")


def _sorted_places(keys, wanted):
    """(places of wanted values among sorted keys, whether they are there)."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


SUMS = [("first_row", pa.int64()), ("text_rows", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("texts", pa.binary()),
        ("n_tokens", pa.binary()), ("n_known", pa.binary()), ("base_score", pa.binary()), ("score", pa.binary())]
SUM_COLUMNS = ("first_row long, text_rows binary, doc_ids array<long>, texts binary, n_tokens binary, n_known binary, "
               "base_score binary, score binary")
SCORES = [("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
          ("base_score", pa.float64()), ("score", pa.float64())]


def _group_scores(unseen, total):
    """A function that looks up the pairs of texts in their group of the model and adds up each text's."""
    def run(model, blocks):
        batches = []
        keys, pairs = np.empty((2, 0), np.uint64)
        counts, shares, seen = np.empty((3, 0))
        for row in model.to_pylist():
            keys, counts, shares = (_unpacked(row[c], k) for c, k in (
                ("keys", np.uint64), ("counts", np.int64), ("shares", np.float64)))
            pairs = _mixed(np.repeat(_unpacked(row["contexts"], np.uint64), _unpacked(row["spans"], np.int32)),
                           _unpacked(row["words"], np.uint64))
            seen = np.log10(1 + _unpacked(row["seen"], np.float32).astype(float))
        order, known = _order(pairs), _order(keys)
        pairs, seen, keys, counts, shares = pairs[order], seen[order], keys[known], counts[known], shares[known]
        for row in blocks.to_pylist():
            contexts, spans = _unpacked(row["contexts"], np.uint64), _unpacked(row["spans"], np.int32)
            repeats, n = _unpacked(row["repeats"], np.int32), _unpacked(row["n"], np.int32)
            at, there = _sorted_places(keys, contexts)
            count, value = np.zeros(len(contexts)), np.full(len(contexts), np.log10(unseen))
            count[there], value[there] = counts[at[there]], shares[at[there]]
            of_pair = np.repeat(np.arange(len(contexts)), spans)
            at, there = _sorted_places(pairs, _mixed(contexts[of_pair], _unpacked(row["words"], np.uint64)))
            score = value[of_pair]
            score[there] += seen[at[there]]
            base, known = np.log10((count + 1) / total)[of_pair], (count > 0)[of_pair]
            text = _unpacked(row["texts"], np.uint32).astype(np.int64)
            sums = [np.bincount(text, n * np.repeat(x, repeats)) for x in (np.ones(len(score)), known, base, score)]
            own = np.flatnonzero(sums[0])
            batches.append(record_batch(SUMS, [[x] for x in (
                row["first_row"], row["text_rows"], row["doc_ids"], _packed(own.astype(np.uint32)),
                *(_packed(s[own].astype(np.int32)) for s in sums[:2]), *(_packed(s[own]) for s in sums[2:]))]))
        return pa.Table.from_batches(batches, pa.schema(SUMS))
    return run


def _text_scores(sums):
    """The scores of the texts of one run of rows, from their sums over all groups."""
    rows, ids, texts, parts = [], [], [], []
    for row in sums.to_pylist():
        if row["doc_ids"] is not None:
            rows.append(_unpacked(row["text_rows"], np.int64))
            ids += row["doc_ids"]
        texts.append(_unpacked(row["texts"], np.uint32).astype(np.int64))
        parts.append([_unpacked(row[c], k).astype(float) for c, k in (
            ("n_tokens", np.int32), ("n_known", np.int32), ("base_score", np.float64), ("score", np.float64))])
    rows, at = np.unique(np.concatenate(rows), return_index=True)
    texts, first = np.concatenate(texts), sums.column("first_row")[0].as_py()
    totals = [np.bincount(texts, np.concatenate(c), rows[-1] + 1)[rows] for c in zip(*parts)]
    return pa.Table.from_batches([record_batch(SCORES, [
        rows + first, [ids[i] for i in at], *(t.astype(np.int64) for t in totals[:2]), *totals[2:]])])


def score(docs, model):
    """doc_id, n_tokens, n_known, base_score and score (log10) of every row of docs (doc_id, text).

    base_score is that of single words with one added to every count. Repeated ids keep a row each.
    """
    stages, sums = Stages(docs.sparkSession), None
    for part in range(PARTS):
        blocks = _numbered_texts(docs, F.col("doc_id")).mapInArrow(_blocks(model.groups, part), BLOCK_COLUMNS)
        found = stages.put(f"scores-{part}", model.packed.where(F.col("group") % PARTS == part).groupBy("group").cogroup(
            blocks.groupBy("group")).applyInArrow(
                _group_scores(model.unseen, float(model.tokens + model.vocabulary + 1)),
                SUM_COLUMNS))
        sums = found if sums is None else sums.unionByName(found)
    found = sums.groupBy("first_row").applyInArrow(
        _text_scores, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double")
    # a long text may be in two runs of rows
    return found.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *(
        F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score"))).drop("row")


def perplexity(score_column, tokens_column):
    """Perplexity per token of a log10 score."""
    return F.pow(F.lit(10.0), -score_column / tokens_column)


def document_scores(spark, folder):
    """The log10 probability of every document; a seventh of the ids is held out of the model."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    model = fit(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
        perplexity(F.col("score"), F.col("n_tokens")).alias("perplexity"))
