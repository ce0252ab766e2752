"""Removing repeated passages of lines, against a plain restatement on made-up texts."""

import random

import pytest

from strata.llm.line_chunks import drop_repeated_chunks


def without_repeats(texts: dict[int, str]) -> dict[int, str]:
    """Cut every three neighbouring lines that occurred before, in the order of ids."""
    seen, result = set(), {}
    for i, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        for n, chunk in enumerate(zip(lines, lines[1:], lines[2:])):
            if chunk in seen:
                removed |= {n, n + 1, n + 2}
            seen.add(chunk)
        result[i] = "\n".join(x for n, x in enumerate(lines) if n not in removed)
    return result


def test_equals_a_plain_restatement(spark):
    draw = random.Random(2)
    line = lambda: " ".join(draw.choices(["alpha", "beta", "gamma", "delta"], k=6))
    shared = [[line() for _ in range(15)] for _ in range(3)]
    texts = {}
    for i in range(60):
        own = [line() for _ in range(draw.randint(0, 9))]
        texts[i] = "\n".join(own + draw.choice([[], *shared]) + [line()])
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, chunk string")
    expected = without_repeats(texts)
    assert sum(expected[i] != texts[i] for i in texts) > 20
    result = drop_repeated_chunks(documents)
    assert result.columns == documents.columns
    assert {r["doc_id"]: r["text"] for r in result.collect()} == expected


@pytest.mark.parametrize("length", [3, 4, 5, 8, 10])
def test_a_shared_passage_goes_whole_and_its_neighbours_stay(spark, length):
    rows, expected = [], {}
    for n in range(20):
        passage = [f"passage {n} line {i}" for i in range(length)]
        for copy in range(3):
            before, after = f"before {n} {copy}", f"after {n} {copy}"
            rows.append((3 * n + copy, "\n".join([before, *passage, after])))
            expected[3 * n + copy] = "\n".join([before, *(passage if copy == 0 else []), after])
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert dict(map(tuple, drop_repeated_chunks(documents).collect())) == expected


def test_unrelated_source_files_keep_what_they_happen_to_share(spark):
    code = """def {0}_total({0}s):
    for {0} in {0}s:
        if {0}.open:
            add({0});
        }
    }
    return total;
}
end
end
end

| --- | --- |
| --- | --- |
| --- | --- |"""
    rows = [(i, code.replace("{0}", name)) for i, name in enumerate(("invoice", "customer", "parcel"))]
    assert sorted(map(tuple, drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == rows


def test_blank_and_equal_lines(spark):
    a, b, c = (f"{x} is a line of some length" for x in "abc")
    x = "x is one line repeated at once"
    rows = [
        (1, f"\n{a}\n\n{b}\n}}\n{c}\n"),
        (2, f"\n{a}\n\n{b}\n}}\n{c}\n"),  # all that is left is blank
        (3, f"{a}\n{b}\n}}\n{c}"),  # without the blank line the bytes differ
        (4, "\n".join([x] * 5)),
        (5, "\n".join([x] * 7 + ["own"])),
        (7, f"{a}\nmiddle\n{c}"),
        (7, f"{a}\nmiddle\n{c}\nmore"),
    ]
    got = sorted(map(tuple, drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got[:5] == [rows[0], (2, ""), rows[2], rows[3], (5, "own")]
    assert got[5:] in ([(7, ""), rows[6]], [rows[5], (7, "more")])


def test_odd_rows(spark):
    passage = "\n".join(f"line {i}" for i in range(40))
    rows = [(None, None), (1, None), (2, ""), (3, "\n" * 50), (4, "\n" * 50), (5, passage), (5, passage), (6, "one line"), (7, "one line"), (8, "z\n" * 30_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, drop_repeated_chunks(documents).collect()), key=str)
    assert [r for r in got if r[0] != 8] == sorted([r for r in rows if r[0] != 8], key=str)
    assert drop_repeated_chunks(documents.limit(0)).count() == 0


def test_time_grows_with_the_length_of_a_text_not_its_square(spark):
    text = "\n".join(f"made-up line {i}" for i in range(150_000))
    documents = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    first, second = (r["text"] for r in drop_repeated_chunks(documents).orderBy("doc_id").collect())
    assert first == text and second == ""
