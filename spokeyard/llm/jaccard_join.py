"""Link documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

Texts are lower-cased (A-Z only) and cut into words at ASCII white space; a
document's set holds the digests of its distinct shingles.

*Candidates.*  Two linked sets differ in at most a quarter of either one's
size.  Each set is dealt by digest into groups, so every differing shingle
spoils one group at most, and a set with more groups than possible
differences shares a whole group with each of its partners.  One digest per
group is sent, only for as many groups as that argument needs, fullest
groups first.  A passage shared by unrelated texts fills few whole groups.

*Search.*  Documents sharing a group are first compared with the smallest
``doc_id`` among them.  Where that left more than one component, the
documents are looked at by their rarest shingles: a linked pair shares one of
the few that neither can do without, and a text with many shingles of its own
is out at once.  What is left is compared block by block.  Each comparison is
a T-occurrence search: the query's shingles name inverted lists
over a block of documents; short lists are merged with a heap, and documents
still able to reach the required overlap are probed in the long lists by
binary search (DivideSkip).

A text with fewer words than a shingle is one shingle; without words the set
is empty and links with nothing.  ``doc_id`` should be unique; rows repeated
in full get equal results.  Rows without a ``doc_id`` are left out.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeyard.llm.texts import LOWER, Digests, mix, pieces, store, text_bytes, word_digests
from spokeyard.operators.components import components

# Sets below this size send single shingles; larger ones groups of a few.
SMALL_SET = 64
# Documents of one block.
BLOCK_DOCUMENTS = 512


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle digests of all rows, ascending within a row, and the first of each row."""
    words, first = word_digests(LOWER[data], offsets)
    count = np.diff(first)
    width = np.minimum(count, shingle)
    number = np.where(count > 0, count - width + 1, 0)
    row = np.repeat(np.arange(len(count)), number)
    at = first[:-1][row] + np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
    found = Digests(words).of(at, at + width[row])
    order = np.argsort((row.astype(np.uint64) << np.uint64(44)) | (found >> np.uint64(20)))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.searchsorted(row[new], np.arange(len(count) + 1))


def _level(size: np.ndarray) -> np.ndarray:
    """Level of a set: -1 sends single shingles, level k deals them into 26 * 2**k groups, at least 0.4 of its size."""
    return np.where(size < SMALL_SET, -1, np.ceil(np.log2(np.maximum(0.4 * size / 26, 1))).astype(np.int64))


def group_digests(sets: np.ndarray, first: np.ndarray, level: np.ndarray, most_different: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the digests of its fullest groups, one more than the differences allowed; with their rows."""
    size = np.diff(first)
    row = np.repeat(np.arange(len(size)), size)
    groups = np.where(level < 0, 1 << 32, 26 * 2 ** np.maximum(level, 0)).astype(np.uint64)
    group = ((sets >> np.uint64(32)) * groups[row]) >> np.uint64(32)
    new = np.ones(len(sets), bool)
    new[1:] = (group[1:] != group[:-1]) | (row[1:] != row[:-1])
    start = np.flatnonzero(new)
    row = row[start]
    digest = mix(np.add.reduceat(mix(sets), start) + level[row].astype(np.uint64)) if len(start) else sets
    members = np.minimum(np.diff(np.append(start, len(sets))), 255)
    order = np.argsort((row.astype(np.uint64) << np.uint64(44)) | ((255 - members).astype(np.uint64) << np.uint64(36)) | (digest >> np.uint64(28)))
    row, digest = row[order], digest[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    sent = place <= most_different[row]
    return digest[sent], row[sent]


def _set_digests(sets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 128-bit digest of each row's set, in two halves."""
    sums = (np.append(np.uint64(0), np.cumsum(mix(x))) for x in (sets, sets ^ np.uint64(0x5851F42D4C957F2D)))
    return tuple(x[first[1:]] - x[first[:-1]] for x in sums)


def _sizes(shingle: int):
    """Size and digest of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in pieces(batch.column(1)):
                sets, first = shingle_sets(data, offsets, shingle)
                columns = [np.diff(first), *(x.view(np.int64) for x in _set_digests(sets, first))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(rows.start, rows.stop - rows.start), *map(pa.array, columns)], ["doc_id", "n_shingles", "high", "low"]
                )

    return run


def _keys(shingle: int, percent: int):
    """The groups each document is found by, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, data, offsets in pieces(batch.column(1)):
                sets, first = shingle_sets(data, offsets, shingle)
                size = np.diff(first)
                # A set met before in this task sends no groups again: it is linked through its equal.
                fresh = np.zeros(len(size), bool)
                for i, key in enumerate(zip(*(x.tolist() for x in _set_digests(sets, first)))):
                    if size[i] and key not in seen:
                        fresh[i] = True
                        seen.add(key)
                if len(seen) > 1_000_000:
                    seen.clear()
                # |A xor B| <= (1 - p) |A or B| <= (1 - p) / p |A|.  The larger set of a pair decides its level.
                different = size * (100 - percent) // percent
                level, above = _level(size), _level(size * 100 // percent + 1)
                for at, sent in ((level, fresh), (above, fresh & (above != level))):
                    keys, owner = group_digests(sets, first, at, np.where(sent, different, -1))
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[rows][owner])], ["key", "doc_id"])

    return run


def _columns(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """All rows of a partition, column by column; none if it is empty."""
    table = [x for x in batches if x.num_rows]
    return [np.concatenate([x.column(i).to_numpy(zero_copy_only=False) for x in table]) for i in range(table[0].num_columns)] if table else []


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, doc_id) of keys that two documents or more have, each with the smallest doc_id of its key."""
    if columns := _columns(batches):
        order = np.lexsort((columns[1], columns[0]))
        key, doc_id = (x[order] for x in columns)
        once = np.append(True, (np.diff(key) != 0) | (np.diff(doc_id) != 0))
        key, doc_id = key[once], doc_id[once]
        start = np.flatnonzero(np.append(True, np.diff(key) != 0))
        n = np.diff(np.append(start, len(key)))
        keep = np.repeat(n > 1, n)
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (key, doc_id, np.repeat(doc_id[start], n))], ["key", "doc_id", "query"])


class InvertedLists:
    """For each shingle of a block of documents, the documents that have it, ascending."""

    def __init__(self, tokens: np.ndarray, owner: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        ordered = tokens[order]
        start = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
        self.tokens, self.bounds, self.members = ordered[start], np.append(start, len(ordered)), owner[order]

    def search(self, query: np.ndarray, needed: np.ndarray) -> np.ndarray:
        """Which documents occur in at least ``needed`` (one number per document) of the query's lists.

        DivideSkip: with T the least overlap needed, documents that occur in
        none of the shortest lists, all but T - 1, cannot reach it.
        """
        found = np.zeros(len(needed), bool)
        if not len(query) or not len(self.tokens):
            return found
        at = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        at = at[self.tokens[at] == query]
        size = self.bounds[at + 1] - self.bounds[at]
        at = at[np.argsort(size, kind="stable")]
        # Lists of the query's other shingles are empty and count as the shortest.
        short = max(len(at) - max(int(needed.min()) - 1, 0), 0)
        lists = [self.members[a:b].tolist() for a, b in zip(self.bounds[at].tolist(), self.bounds[at + 1].tolist())] if short else []
        long = lists[short:][::-1]
        document, count = -1, 0

        def probe() -> None:
            overlap, left = count, len(long)
            for entries in long:
                if overlap >= needed[document] or overlap + left < needed[document]:
                    break
                i = bisect_left(entries, document)
                overlap += i < len(entries) and entries[i] == document
                left -= 1
            found[document] = overlap >= needed[document]

        for entry in heapq.merge(*lists[:short]):
            if entry != document and document >= 0:
                probe()
                count = 0
            document, count = entry, count + 1
        if document >= 0:
            probe()
        return found


def _search(shingle: int, percent: int):
    """Rows sorted by (query, block), the query's own text first: keep the documents linked to the query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, query = None, None
        for batch in batches:
            asked, doc_id = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)
            for rows, data, offsets in pieces(batch.column(2)):
                sets, first = shingle_sets(data, offsets, shingle)
                a, d = asked[rows], doc_id[rows]
                start = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
                hits = []
                for i, j in zip(start, np.append(start[1:], len(a))):
                    if a[i] != current:
                        current, query = a[i], None
                    if d[i] == current:
                        query = sets[first[i] : first[i + 1]]
                    if query is None or j == i + 1 and d[i] == current:
                        continue
                    size = np.diff(first[i : j + 1])
                    needed = -(-percent * (size + len(query)) // (100 + percent))
                    found = InvertedLists(sets[first[i] : first[j]], np.repeat(np.arange(j - i), size)).search(query, needed)
                    hits.append(i + np.flatnonzero(found & (d[i:j] != current)))
                if hits:
                    at = np.concatenate(hits)
                    yield pa.RecordBatch.from_arrays([pa.array(a[at]), pa.array(d[at])], ["src", "dst"])

    return run


def _links(texts: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (query, doc_id) that are linked, as (src, dst)."""
    # Blocks of one query go to different tasks, each with the query's own text.
    blocks = F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS)).cast("int")
    queries = pairs.groupBy("query").agg(blocks.alias("blocks"))
    own = queries.select("query", F.col("query").alias("doc_id"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    others = pairs.join(queries, "query").select("query", "doc_id", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block"))
    wanted = own.unionByName(others).withColumn("other", F.col("doc_id") != F.col("query"))
    rows = texts.join(wanted, "doc_id").repartition("query", "block").sortWithinPartitions("query", "block", "other")
    return rows.select("query", "doc_id", "text").mapInArrow(_search(shingle, percent), "src long, dst long").distinct()


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of keys that join more than one component."""
    if columns := _columns(batches):
        key, doc_id, label = columns
        order = np.argsort(key, kind="stable")
        start = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        several = np.minimum.reduceat(label[order], start) != np.maximum.reduceat(label[order], start)
        found, at = np.unique(doc_id[order][np.repeat(several, np.diff(np.append(start, len(key))))], return_index=True)
        labels = label[order][np.repeat(several, np.diff(np.append(start, len(key))))][at]
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(labels)], ["doc_id", "label"])


def _tokens(shingle: int):
    """One row per shingle of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
            for rows, data, offsets in pieces(batch.column(1)):
                sets, first = shingle_sets(data, offsets, shingle)
                size = np.diff(first)
                columns = [sets.view(np.int64), *(np.repeat(x, size) for x in (ids[rows], size, labels[rows]))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "doc_id", "size", "label"])

    return run


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key another document has too, with the number of its documents."""
    if columns := _columns(batches):
        order = np.lexsort((columns[1], columns[0]))
        key, doc_id, size, label = (x[order] for x in columns)
        once = np.append(True, (np.diff(key) != 0) | (np.diff(doc_id) != 0))
        key, doc_id, size, label = (x[once] for x in (key, doc_id, size, label))
        start = np.flatnonzero(np.append(True, np.diff(key) != 0))
        n = np.diff(np.append(start, len(key)))
        n = np.repeat(n, n)
        yield pa.RecordBatch.from_arrays([pa.array(x[n > 1]) for x in (key, doc_id, size, label, n)], ["key", "doc_id", "size", "label", "documents"])


def _rarest(percent: int):
    """Of each document, the shared shingles among its rarest, of which a linked document has one at least."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if columns := _columns(batches):
            order = np.lexsort((columns[0], columns[4], columns[1]))
            key, doc_id, size, label, _ = (x[order] for x in columns)
            start = np.searchsorted(doc_id, doc_id)
            shared = np.searchsorted(doc_id, doc_id, "right") - start
            # Shingles that no other document has come first in the order of rarity.
            place = size - shared + np.arange(len(key)) - start
            kept = place <= size - -(-percent * size // 100)
            yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (key, doc_id, size, label)], ["key", "doc_id", "size", "label"])

    return run


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie the documents of each key that joins several components to the smallest of them."""
    if columns := _columns(batches):
        order = np.lexsort((columns[1], columns[0]))
        key, doc_id, _, label = (x[order] for x in columns)
        start = np.flatnonzero(np.append(True, np.diff(key) != 0))
        n = np.diff(np.append(start, len(key)))
        several = np.repeat(np.minimum.reduceat(label, start) != np.maximum.reduceat(label, start), n)
        ties = np.unique(np.stack([np.repeat(doc_id[start], n), doc_id, label])[:, several], axis=1)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, ties)), ["src", "dst", "label"])


def _search_blocks(shingle: int, percent: int):
    """Rows sorted by (cluster, low, high): compare the documents of block ``low`` with those of block ``high``.

    Components that a link has joined count as one from then on, so two large
    ones give one link, not one for each pair of their documents.
    """

    def search(rows: list[tuple]) -> pa.RecordBatch:
        doc_id, label, block = (np.array(x) for x in list(zip(*rows))[:3])
        text = pa.array([x[3] for x in rows])
        data, offsets = text_bytes(text)
        sets, first = shingle_sets(data, offsets, shingle)
        size, high = np.diff(first), block == block.max()
        owner = np.repeat(np.arange(len(size)), size)
        index = InvertedLists(sets[high[owner]], owner[high[owner]])
        links = []
        label = np.unique(label, return_inverse=True)[1]
        for i in np.flatnonzero(block == block.min()):
            # Documents outside the block, or linked already, need more than they can have.
            wanted = high & (label != label[i]) & (size * percent <= size[i] * 100) & (size[i] * percent <= size * 100)
            if wanted.any():
                needed = np.where(wanted, -(-percent * (size + size[i]) // (100 + percent)), 1 << 40)
                found = np.flatnonzero(index.search(sets[first[i] : first[i + 1]], needed))
                found = found[np.unique(label[found], return_index=True)[1]]
                label[np.isin(label, label[found])] = label[i]
                links.append(np.stack([np.full(len(found), doc_id[i]), doc_id[found]]))
        return pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(links, 1) if links else np.zeros((2, 0), np.int64))), ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for *key, doc_id, label, block, text in zip(*(x.to_pylist() for x in batch.columns)):
                if key != current and rows:
                    yield search(rows)
                    rows = []
                current = key
                rows.append((doc_id, label, block, text))
        if rows:
            yield search(rows)

    return run


def _links_across(texts: DataFrame, ties: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between documents that ``ties`` (src, dst, label of dst) connect but whose components differ so far."""
    clusters = components(ties).toDF("doc_id", "cluster").join(ties.select(F.col("dst").alias("doc_id"), "label").distinct(), "doc_id")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # Every two blocks of a cluster meet in one task, which holds no more than their documents.
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("doc_id", "label", "block", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    rows = texts.join(met, "doc_id").repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
    rows = rows.select("cluster", "low", "high", "doc_id", "label", "block", "text")
    return rows.mapInArrow(_search_blocks(shingle, percent), "src long, dst long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable over links."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    sketches = store(texts.mapInArrow(_sizes(shingle), "doc_id long, n_shingles long, high long, low long"), "sketches")
    same_set = ["n_shingles", "high", "low"]
    equal = sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("lead"))

    keys = texts.mapInArrow(_keys(shingle, percent), "key long, doc_id long").repartition("key")
    shared = store(keys.mapInArrow(_shared, "key long, doc_id long, query long"), "shared")
    near = store(shared.where("doc_id != query").select("query", "doc_id").distinct(), "near")
    links = store(_links(texts, near, shingle, percent), "links")

    members = sketches.where("n_shingles > 0").join(equal, same_set).select("doc_id", "lead")
    copies = members.where("doc_id != lead").select(F.col("lead").alias("src"), F.col("doc_id").alias("dst"))
    known = components(links.unionByName(copies))
    labelled = shared.join(known, shared.doc_id == known.id, "left").select("key", "doc_id", F.coalesce("label", "doc_id").alias("label"))
    still_open = labelled.repartition("key").mapInArrow(_open, "doc_id long, label long").distinct()
    tokens = texts.join(still_open, "doc_id").select("doc_id", "text", "label").mapInArrow(_tokens(shingle), "key long, doc_id long, size long, label long")
    frequent = tokens.repartition("key").mapInArrow(_frequent, "key long, doc_id long, size long, label long, documents long")
    rarest = frequent.repartition("doc_id").mapInArrow(_rarest(percent), "key long, doc_id long, size long, label long")
    ties = store(rarest.repartition("key").mapInArrow(_stars, "src long, dst long, label long").distinct(), "ties")
    rest = store(_links_across(texts, ties, shingle, percent), "links")
    # Two components joined by a late link become one.
    label_of = known.select("id", "label")
    late = (
        rest.join(label_of.toDF("src", "a"), "src", "left").join(label_of.toDF("dst", "b"), "dst", "left")
        .select(F.coalesce("a", "src").alias("src"), F.coalesce("b", "dst").alias("dst"))
    )
    joined = components(late).toDF("label", "final")
    final = sketches.select("doc_id", "n_shingles").join(known, F.col("doc_id") == F.col("id"), "left")
    return (
        final.select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("label"))
        .join(joined, "label", "left")
        .select("doc_id", "n_shingles", F.coalesce("final", "label").alias("component_id"))
    )
