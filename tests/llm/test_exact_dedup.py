import hashlib
import re

from logweave.llm import exact_dedup

SCHEMA = "doc_id long, text string, digest string, block int"


def expected(rows):
    groups = {}
    for i, (doc_id, text, *_) in enumerate(rows):
        key = re.sub(r"[\x20\x09-\x0d]", "", text or "")
        order = (-len(text or ""), doc_id is None, doc_id or 0)
        groups.setdefault(key, []).append((order, i, doc_id))
    out = []
    for key, members in groups.items():
        digest = hashlib.sha256(key.encode()).hexdigest()
        best = min(members, key=lambda m: m[0])[2]
        out += [(doc_id, best, len(members), digest) for _, _, doc_id in members]
    return out


# Made-up texts: nulls, empty and long texts, ties, repeated rows, a null id, clashing column names.
ROWS = [
    (1, "a b c", "x", 1), (2, "a  b c", "x", 1), (3, "abc", "x", 2), (4, None, None, None), (5, "", "x", 1),
    (6, " \t\n", "x", 1), (7, "only one", "x", 1), (8, "Éa b", "x", 1), (9, "Éab", "x", 1), (10, "w " * 50_000, "x", 1),
    (11, "w" * 50_000, "x", 1), (12, "tie", "x", 1), (12, "tie", "x", 1), (13, "t ie", None, 1), (14, "ti e", "x", 1),
    (None, "none", "x", 1), (15, "none", "x", 1), (None, "lost", "x", 1), (None, "lost", "x", 1),
]


def test_groups_match_grouping_in_memory(spark):
    got = exact_dedup.copy_groups(spark.createDataFrame(ROWS, SCHEMA).repartition(3)).collect()
    by = lambda r: tuple(str(x) for x in r)
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=by) == sorted(expected(ROWS), key=by)
    kept = [r.text_sha256 for r in got if r.kept]
    assert len(kept) == len(set(kept)) == len({r.text_sha256 for r in got})


def test_a_full_filter_changes_nothing(spark):
    rows = [(i, f"text {i % 700}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    few = {tuple(r) for r in exact_dedup.copy_groups(docs, max_filter_bits=1).collect()}
    assert few == {tuple(r) for r in exact_dedup.copy_groups(docs).collect()}
    assert sum(r[3] for r in few) == 700


def test_only_possible_repeats_are_flagged(spark):
    docs = spark.createDataFrame([(i, str(min(i, 1990))) for i in range(2000)], "n long, digest string")
    cells = exact_dedup.repeated_cells(docs, 4)
    flagged = exact_dedup.with_repeat_flag(docs, cells, 4).where("may_repeat").collect()
    assert {r.n for r in flagged} >= set(range(1990, 2000))
    assert len(flagged) < 100


def test_drop_copies_keeps_whole_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = exact_dedup.drop_copies(docs)
    assert got.columns == docs.columns
    keep = {(d, k) for _, d, _, k in expected(ROWS)}
    rows = got.collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(d) for d, _ in keep)
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0
    assert exact_dedup.copy_groups(docs.limit(0)).count() == 0
