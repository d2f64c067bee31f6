"""Repeated runs of lines, against a direct comparison of all windows."""

import random

from marquee.llm.line_dedup import deduplicate_lines


def directly(docs, size, words=50):
    seen, out = set(), {}
    for doc, text in sorted(docs, key=lambda x: x[0]):
        if text is None:
            out[doc] = (None, 0)
            continue
        lines = text.split("\n")
        full = [i for i, x in enumerate(lines) if x.strip()]
        gone = set()
        for length in range(1, size + 1):
            for start in range(len(full) - length + 1):
                window = tuple(lines[i] for i in full[start:start + length])
                if length < size and len(" ".join(window).split()) < words:
                    continue
                if window in seen:
                    gone.update(full[start:start + length])
                seen.add(window)
        out[doc] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return out


def test_equals_the_direct_comparison(spark):
    dice = random.Random(3)
    docs = [(i, "\n".join(dice.choices(["", " ", *"abcdefghij"], k=dice.randint(0, 25)))) for i in range(150)]
    docs += [(200 + i, docs[7][1]) for i in range(40)]
    docs += [(300, None), (301, ""), (302, "a"), (303, "same\n" * 500), (304, "\n".join(map(str, range(5000))))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "doc_id AS id", "'x' AS start", "1 AS lines")
    for size in (1, 2, 3, 5):
        out = deduplicate_lines(frame, size)
        assert out.columns == [*frame.columns, "removed_lines"]
        assert {r.doc_id: (r.text, r.removed_lines) for r in out.collect()} == directly(docs, size)


def test_short_runs_with_many_words_count(spark):
    paragraph, half = " ".join(f"w{i}" for i in range(50)), " ".join(f"h{i}" for i in range(25))
    docs = [(1, paragraph), (2, f"new\n{paragraph}\nlast"), (3, f"{half}\n\n{half} "), (4, f"a\n{half}\n{half} \nb"), (5, half),
            (6, "short\nlines"), (7, "short\nlines"), (8, paragraph), (9, paragraph[:-4])]
    found = {r.doc_id: (r.text, r.removed_lines) for r in
             deduplicate_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == directly(docs, 3)
    assert {doc: removed for doc, (_, removed) in found.items() if removed} == {2: 1, 4: 2, 8: 1}


def test_empty_table(spark):
    assert deduplicate_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
