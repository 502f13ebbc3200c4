"""Similarity join of texts by the Jaccard similarity of their word n-grams.

Texts are sketched by MinHash.  Sketches are cut into bands, and texts that agree in a band
become candidates, so the shuffle moves band hashes instead of texts.  The number of bands
and of rows in a band follow from the recall wanted at the threshold.  Candidates are
then compared on their full n-gram sets, and similar texts are joined into classes.

Copies of one text count once.  A bucket of few texts yields all its pairs.  The texts of
larger ones are joined exactly: similar texts share one of their rarest n-grams, so texts
that only have a template in common mostly never meet.  Groups of texts that do share them are
compared in blocks, all with all, which yields each text's number of links instead of a row for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm import words as w
from logweave.llm.components import connected_components
from logweave.llm.exact_dedup import filter_size, repeated_cells, with_repeat_flag
from logweave.llm.tables import join_groups, keep

#: Buckets of at most this many texts yield all their pairs.
SMALL_BUCKET = 16
#: Larger groups are compared in blocks of about this many texts.
BLOCK = 1000
#: Texts and n-grams in a part of a block that is compared at once.
PART, COLUMNS = 250, 1 << 14
#: Cells that n-grams are counted in to tell rare from common ones.
CELLS = 1 << 22


def choose_bands(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band that find a pair at ``threshold`` with probability ``recall``.

    Takes the most rows per band, thus the fewest false candidates, within ``max_hashes``.
    """
    for rows in range(max_hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows))) if threshold < 1 else 1
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("no banding reaches this recall; allow more hashes")


def ngram_sets(texts: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts: hashes of all word n-grams, and where each text's begin and end.

    A text of fewer than ``n`` words has one n-gram, all its words; one without words has none.
    """
    for _, data, offsets in w.blocks(texts):
        words = w.split(data, offsets)
        hashes, whole = words.ngrams(n)
        count = np.diff(words.bounds)
        for few in range(1, n):
            short = words.bounds[:-1][count == few]
            if len(short):
                hashes[short] = words.ngrams(few)[0][short]
                whole[short] = True
        yield hashes[whole], np.concatenate([[0], np.cumsum(np.where(count, np.maximum(count - n + 1, 1), 0))])


def band_hashes(text: Column, n: int, bands: int, rows: int) -> Column:
    """The MinHash band hashes of a text; null for a text without words."""
    random = np.random.default_rng(5)
    turn = random.integers(0, 1 << 63, (2, bands * rows), dtype=np.uint64)

    def sketch(texts: pa.Array) -> pa.Array:
        out = []
        for hashes, bounds in ngram_sets(texts, n):
            full = np.flatnonzero(np.diff(bounds))
            least = np.zeros((len(full), bands * rows), np.uint64)
            for i in range(bands * rows if len(full) else 0):
                values = (hashes ^ turn[0, i]) * (turn[1, i] | np.uint64(1))
                least[:, i] = np.minimum.reduceat(values, bounds[full])
            joined = np.zeros((len(full), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
            for i in range(rows):
                joined = w.mix(joined ^ least[:, i::rows])
            ends = np.searchsorted(full, np.arange(len(bounds))) * bands
            empty = np.diff(bounds) == 0
            lists = pa.ListArray.from_arrays(
                pa.array(ends.astype(np.int32), mask=np.append(empty, False)), pa.array(joined.view(np.int64).ravel())
            )
            out.append(lists)
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))

    sketch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(sketch, "array<bigint>")(text)


def jaccard(a: Column, b: Column, n: int) -> Column:
    """Jaccard similarity of two texts' sets of word n-grams."""

    def sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for hashes, bounds in ngram_sets(texts, n):
            for i, j in zip(bounds[:-1], bounds[1:]):
                yield np.unique(hashes[i:j])

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(sets(left), sets(right)):
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(shared / max(1, len(x) + len(y) - shared))
        return pa.array(out, pa.float64())

    compare.__annotations__ = {"left": pa.Array, "right": pa.Array, "return": pa.Array}
    return F.arrow_udf(compare, "double")(a, b)


def _pairs(bucket: DataFrame) -> DataFrame:
    """All pairs of texts in buckets of at most SMALL_BUCKET."""
    members = bucket.groupBy("key").agg(F.sort_array(F.collect_set("node")).alias("nodes"))
    later = F.transform("nodes", lambda a, i: F.transform(F.slice("nodes", i + 2, SMALL_BUCKET), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    return members.select(F.explode(F.flatten(later)).alias("pair")).select("pair.a", "pair.b")


def _buckets(keyed: DataFrame, job: str) -> DataFrame:
    """Rows of buckets with several texts, with the bucket's size ``n``."""
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return join_groups(keyed, keep(sizes, job), "key", "n")


def candidate_pairs(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs ``a < b`` of texts (``node``) that agree in a band, and the texts of large buckets (``node``).

    Pairs of two texts that are both in large buckets are left to :func:`_crowd_links`, which finds all their links.
    """
    buckets = _buckets(sketches.select("node", F.explode("bands").alias("key")), "band_buckets")
    crowd = keep(buckets.where(F.col("n") > SMALL_BUCKET).select("node").distinct(), "crowd")
    pairs = _pairs(buckets.where(F.col("n") <= SMALL_BUCKET)).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(crowd.select(F.col("node").alias(side), F.lit(True).alias(f"{side}_crowded")), side, "left")
    return pairs.where("a_crowded is null or b_crowded is null").select("a", "b"), crowd


def _ngram_levels(texts: DataFrame, n: int) -> np.ndarray:
    """For each cell of n-gram hashes, the number of binary digits of its count in ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for hashes, _ in ngram_sets(batch.column(0), n):
                np.add.at(total, (hashes % np.uint64(CELLS)).astype(np.int64), 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    found = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(CELLS, np.uint8)
    levels[found["cell"].to_numpy()] = np.frexp(found["n"].to_numpy().astype(float))[1]
    return levels


def rare_ngrams(text: Column, n: int, threshold: float, levels: np.ndarray) -> Column:
    """So many of a text's rarest n-grams that any text at ``threshold`` shares one of its own with them."""

    def rarest(texts: pa.Array) -> pa.Array:
        out = []
        for hashes, bounds in ngram_sets(texts, n):
            for i, j in zip(bounds[:-1], bounds[1:]):
                own = np.unique(hashes[i:j])
                order = np.argsort(levels[(own % np.uint64(CELLS)).astype(np.int64)], kind="stable")
                out.append(own[order[: len(own) - math.ceil(threshold * len(own) - 1e-6) + 1]].view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    rarest.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(rarest, "array<bigint>")(text)


def _shared_ngrams(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set on the left has in common with each on the right."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    shared, held = np.zeros((len(left), len(right))), []
    for sets in (left, right) if len(both) else ():
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        place = np.minimum(np.searchsorted(both, values), len(both) - 1)
        known = both[place] == values
        held.append((len(sets), owner[known], place[known]))
    for start in range(0, len(both), COLUMNS):
        marks = []
        for size, owner, place in held:
            here = (place >= start) & (place < start + COLUMNS)
            marks.append(np.zeros((size, min(COLUMNS, len(both) - start)), np.float32))
            marks[-1][owner[here], place[here] - start] = 1
        shared += marks[0] @ marks[1].T
    return shared


def _compare_block(threshold: float, n: int):
    """For each linked text of a block, its number of links, and the first text that links lead to from it.

    A block holds the texts of two places of a group, which are compared with each other, or those of one.
    """

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        sets = [np.unique(hashes[i:j]) for hashes, bounds in ngram_sets(block["text"], n) for i, j in zip(bounds[:-1], bounds[1:])]
        sizes, place, nodes = np.array([len(x) for x in sets]), block["place"].to_numpy(), block["node"].to_numpy()
        left, right = np.flatnonzero(place == block["i"][0].as_py()), np.flatnonzero(place == block["j"][0].as_py())
        linked = np.zeros((len(left), len(right)), bool)
        for i in range(0, len(left), PART):
            for j in range(0, len(right), PART):
                a, b = left[i : i + PART], right[j : j + PART]
                shared = _shared_ngrams([sets[k] for k in a], [sets[k] for k in b])
                linked[i : i + PART, j : j + PART] = shared / (sizes[a][:, None] + sizes[b] - shared) >= threshold
        linked &= left[:, None] != right
        links, first = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        links[right] = linked.sum(0)
        links[left] = linked.sum(1)
        before = None
        while before is None or (first != before).any():
            before = first.copy()
            first[left] = np.minimum(first[left], np.where(linked, first[right], len(nodes)).min(1, initial=len(nodes)))
            first[right] = np.minimum(first[right], np.where(linked, first[left][:, None], len(nodes)).min(0, initial=len(nodes)))
        some = np.flatnonzero(links)
        return pa.table({"node": nodes[some], "first": nodes[first[some]], "n_links": links[some]})

    return compare


def _crowd_links(texts: DataFrame, threshold: float, n: int) -> DataFrame:
    """All links between ``texts`` (``node, text``), counted: ``node, first, n_links``.

    A text has one row for each block with links from it, and ``first`` is another text that they lead to, or itself.
    """
    rarest = rare_ngrams(F.col("text"), n, threshold, _ngram_levels(texts, n))
    keyed = keep(texts.select("node", F.explode(rarest).alias("key")), "rare_ngrams")
    groups = connected_components(_buckets(keyed, "shared_ngrams").select(F.col("key").alias("a"), F.col("node").alias("b")))
    members = keep(groups.toDF("node", "group").join(texts.select("node"), "node", "left_semi"), "crowded_texts")
    sizes = keep(members.groupBy("group").agg(F.count("*").alias("n")).where("n > 1"), "crowded_groups")
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = join_groups(members, sizes, "group", "n").select("node", "group", F.pmod(F.xxhash64("node"), blocks).alias("place"), blocks.alias("blocks"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    sides = met.select("node", "group", "place", F.least("place", "other").alias("i"), F.greatest("place", "other").alias("j"))
    return sides.join(texts, "node").groupBy("group", "i", "j").applyInArrow(_compare_block(threshold, n), "node long, first long, n_links long")


def _node(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _flag_members(rows: DataFrame, wanted: DataFrame, job: str) -> DataFrame:
    """Add ``may_repeat`` to ``rows``: false where their ``digest`` is surely not among the distinct ones of ``wanted``."""
    blocks = filter_size(wanted.count())
    return with_repeat_flag(rows, keep(repeated_cells(wanted, blocks, 1), job), blocks)


def _texts_of(texts: DataFrame, wanted: DataFrame, job: str) -> DataFrame:
    """``node, text`` for the distinct nodes ``wanted`` (``digest``)."""
    likely = _flag_members(texts.select(F.col("node").alias("digest"), "text"), wanted, f"{job}_cells").where("may_repeat")
    found = likely.groupBy("digest").agg(F.first("text").alias("text")).join(wanted, "digest", "left_semi")
    return keep(found.withColumnRenamed("digest", "node"), f"{job}_texts")


def _compared(pairs: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """``pairs`` with the ``similarity`` of their texts."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return keep(both.select("a", "b", jaccard(F.col("text_a"), F.col("text_b"), n).alias("similarity")), "compared")


def similar_texts(documents: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.9995) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sketched documents ``(doc_id, node)``, the number of links of each linked text ``(node, n_links)``, and the links' components.

    A text is named by a 64-bit hash, ``node``.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = documents.select("doc_id", _node(F.col("text")).alias("node"), "text")
    sketches = keep(texts.select("doc_id", "node", band_hashes(F.col("text"), n, bands, rows).alias("bands")), "sketches")
    distinct = sketches.where("bands is not null").groupBy("node").agg(F.first("bands").alias("bands"))
    pairs, crowd = candidate_pairs(keep(distinct, "distinct_sketches"))
    pairs = keep(pairs, "candidates")
    wanted = keep(pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct(), "candidate_nodes")
    links = _compared(pairs, _texts_of(texts, wanted, "candidate"), n).where(F.col("similarity") >= threshold)
    joined, counted = links.select("a", "b"), links.select(F.explode(F.array("a", "b")).alias("node"), F.lit(1).cast("long").alias("n_links"))
    if not crowd.isEmpty():
        more = keep(_crowd_links(_texts_of(texts, crowd.select(F.col("node").alias("digest")), "crowd"), threshold, n), "crowd_links")
        joined = joined.unionByName(more.select(F.col("node").alias("a"), F.col("first").alias("b")))
        counted = counted.unionByName(more.select("node", "n_links"))
    return sketches.select("doc_id", "node"), counted.groupBy("node").agg(F.sum("n_links").alias("n_links")), connected_components(joined)


def similarity_classes(documents: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.9995) -> DataFrame:
    """One row per document: its class of similar texts and its links to other texts.

    Two texts are linked when the Jaccard similarity of their sets of ``n`` consecutive
    words is at least ``threshold``; chains of links make a class, named by its smallest
    ``doc_id`` in ``class_id``.  Equal texts are in one class, also empty and null ones.
    ``n_links`` counts the links from the document's text to different texts.

    Returns ``doc_id, class_id, class_size, n_links``.
    """
    rows, counts, components = similar_texts(documents, threshold, n, recall)
    nodes = (
        rows.groupBy("node").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
        .join(components, "node", "left").join(counts, "node", "left")
        .select("node", "least", "copies", F.coalesce("component", "node").alias("component"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))
    )
    nodes = keep(nodes, "text_classes")
    classes = nodes.groupBy("component").agg(F.min("least").alias("class_id"), F.sum("copies").alias("class_size"), F.count("*").alias("texts"))
    named = keep(join_groups(nodes, keep(classes, "classes"), "component", "texts").select("node", "copies", "class_id", "class_size", "n_links"), "named_texts")
    return join_groups(rows, named, "node", "copies").select("doc_id", "class_id", "class_size", "n_links")


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """``documents``, all columns, with one document of each class: that with the smallest ``doc_id``.

    Documents with no similar text all stay, and most of them aren't shuffled.  Of repeated
    rows one stays.
    """
    rows, _, components = similar_texts(documents, threshold, n)
    members = rows.groupBy("node").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    nodes = keep(members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")), "text_classes")
    first = nodes.groupBy("component").agg(
        F.min_by("node", F.struct(F.col("least").isNull(), "least", "node")).alias("stays"), F.sum("copies").alias("size"), F.count("*").alias("texts"), F.min("least").alias("class_id")
    ).where("size > 1")
    several = keep(
        join_groups(nodes, keep(first, "classes"), "component", "texts").select(F.col("node").alias("digest"), "stays", "class_id", "component"),
        "class_members",
    )
    whole = documents.select(F.struct("*").alias("document"), _node(F.col("text")).alias("digest"))
    flagged = _flag_members(whole, several.select("digest"), "class_cells")
    possible = flagged.where("may_repeat").join(several, "digest", "left")
    stays = possible.where("component is not null and digest = stays and document.doc_id <=> class_id").dropDuplicates(["component"])
    return (
        flagged.where("not may_repeat").select("document.*")
        .unionByName(possible.where("component is null").select("document.*"))
        .unionByName(stays.select("document.*"))
    )
