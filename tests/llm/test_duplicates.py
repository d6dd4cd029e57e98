"""Exact duplicates and repeated lines on small tables with odd rows."""

import hashlib
import random
import re

import pytest

from jobsift.llm import exact_dedup, line_dedup


def test_copies_differ_only_in_white_space(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SLICE_ROWS", 3)
    rows = [(i, "many  copies\n" if i % 2 else "many copies ", "x") for i in range(50, 70)]
    rows += [(4, "a b", "x"), (3, "a\t\tb", "y"), (3, "a b", "z"), (9, None, None), (8, "", None), (None, "a b", None), (11, "a b", None), (12, "x" * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    found = exact_dedup.deduplicate(docs).collect()
    groups: dict[str, list] = {}
    for i, t, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    expected = []
    for text, ids in groups.items():
        keep = min(i for i in ids if i is not None)
        expected += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=repr) == sorted(expected, key=repr)
    assert sorted(r.doc_id for r in found if r.kept) == sorted(min(i for i in ids if i is not None) for ids in groups.values())
    assert exact_dedup.deduplicate(docs.limit(0)).collect() == []


FOOTER = "Apply now on our site today.\nEqual chances for all people.\nSee you soon then."


def test_later_copies_of_runs_go(spark):
    rows = [
        (1, f"First posting text here.\n{FOOTER}\nend"),
        (2, f"{FOOTER}\nSecond posting text here.\nend"),
        (3, f"Third one.\n\n{FOOTER}"),
        (4, None),
        (5, ""),
        (6, "own words in this line\nown words in this line"),
        (7, "Third one."),
        (7, "Third one."),
        (8, f"First posting text here.\n{FOOTER}\nend"),
        (None, "a line without an identifier"),
    ]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, _at int")
    found = line_dedup.remove_repeated_lines(docs).collect()
    assert len(found) == len(rows)
    texts = {r.doc_id: r.text for r in found}
    assert texts[1] == rows[0][1]
    assert texts[2] == "Second posting text here.\nend"
    assert texts[3] == "Third one.\n"
    assert texts[4] is None and texts[5] == "" and texts[7] == "Third one."
    assert texts[6] == "own words in this line"
    assert texts[8] == ""
    assert texts[None] == "a line without an identifier"
    assert {r.doc_id: r.removed_lines for r in found}[2] == 3
    assert line_dedup.remove_repeated_lines(docs.limit(0)).collect() == []


def without_copied_runs(texts: dict[int, str], min_words: int) -> dict[int, str]:
    """Delete every run of lines with enough words that also starts earlier, by trying all runs."""
    lines = {i: re.split(r"\n(?=[^\S\n]*\S)", t) for i, t in texts.items()}
    seen, cut = set(), {i: set() for i in lines}
    for i in sorted(lines):
        names = [x.strip() for x in lines[i]]
        for first in range(len(names)):
            runs = [(tuple(names[first : last + 1]), last) for last in range(first, len(names)) if names[first]]
            for run, last in runs:
                if run in seen and len(" ".join(run).split()) >= min_words:
                    cut[i].update(range(first, last + 1))
            seen.update(run for run, _ in runs)
    return {i: "\n".join(x for at, x in enumerate(lines[i]) if at not in cut[i]) for i in lines}


@pytest.mark.parametrize("min_words", [1, 4, 7])
def test_against_all_runs_of_short_lines(spark, min_words):
    """Few different short lines, so that runs overlap, repeat within a text and have parts in several places."""
    rng = random.Random(min_words)
    pieces = ["aa bb", "cc", "dd", "ee ff gg", "", " cc ", "one line with many words here"]
    texts = {i: "\n".join(rng.choice(pieces) for _ in range(rng.randrange(1, 9))) for i in range(10, 130)}
    texts |= {1: "aa bb\ncc", 2: "cc\ndd", 3: "aa bb\ncc\ndd", 4: "aa bb\ncc\ndd"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs, min_words=min_words).collect()}
    assert {i: r.text for i, r in found.items()} == without_copied_runs(texts, min_words)
    assert min_words != 4 or (found[3].text, found[4].text, found[4].removed_lines) == (texts[3], "", 3)


def test_maximal_runs(spark):
    rows = [(1, f"Opening words.\n{FOOTER}\nend"), (2, f"\nOther words.\n\n{FOOTER}\nend"), (3, "end")]
    found = line_dedup.repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r._doc.id, r._at, r._last, r.source_id, r.source_at) for r in found] == [(2, 2, 5, 1, 1)]


def test_against_a_search_for_every_run(spark, sf0001):
    """Each line that goes has an earlier copy, and no long run with an earlier copy stays."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    before = {r.doc_id: r.text.split("\n") for r in docs.collect()}
    seen: set[str] = set()
    for i in sorted(before):
        here: set[str] = set()
        expected = []
        for line in before[i]:
            key = line.strip()
            if not (key in seen | here and len(key.split()) >= line_dedup.MIN_WORDS):
                expected.append(line)
            here.add(key)
        seen |= here
        kept = found[i].split("\n") if found[i] else []
        long = lambda lines: [x for x in lines if len(x.split()) >= line_dedup.MIN_WORDS]
        assert long(kept) == long(expected)
