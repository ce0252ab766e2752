"""Finding test items in documents, on texts made up for the tests."""

import random

from strata.llm.decontaminate import ItemSearch, best_match, contaminated_documents, drop_contaminated, pieces

ITEM = "Which planet, seen from the harbour at night, is brighter than every star but the sun?"


def distance_to_part(item: str, text: str) -> int:
    """Edit distance of ``item`` to the most similar part of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row[0] = row[:], i
        for j, b in enumerate(text, 1):
            row[j] = min(before[j - 1] + (a != b), before[j] + 1, row[j - 1] + 1)
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    draw = random.Random(3)
    for _ in range(300):
        item = "".join(draw.choices("abc", k=draw.randint(1, 90)))
        text = "".join(draw.choices("abcd", k=draw.randint(0, 120)))
        masks = {c: sum(1 << i for i, x in enumerate(item) if x == c) for c in set(item)}
        assert best_match(masks, len(item), text)[0] == distance_to_part(item, text)


def test_pieces_cover_the_item():
    assert "".join(p for _, p in pieces("abcdefghij", 3)) == "abcdefghij" and len(pieces("abcdefghij", 3)) == 4


def test_search_finds_every_passage_within_the_budget():
    draw = random.Random(5)
    items = [(i, "".join(draw.choices("abcdefgh ", k=draw.randint(40, 150)))) for i in range(20)]
    search = ItemSearch(items)
    for i, item in items:
        for edits in range(len(item) // 15 + 3):
            changed = list(item)
            for at in draw.sample(range(len(item)), edits):
                changed[at] = draw.choice(["", "x", "yz"])
            text = "".join(draw.choices("abcdefgh ", k=100)) + "".join(changed) + "tail"
            expected = {n for n, other in items if distance_to_part(other, text) <= len(other) // 15}
            assert {n for n, _, _ in search.find(text)} == expected


def test_odd_rows(spark, scratch_dir):
    near = ITEM.upper().replace("BRIGHTER", "brightr").replace(" ", "\n")
    rows = [(1, "Intro. " + ITEM), (2, near), (3, "clean text " * 9000), (4, None), (5, ""), (None, ITEM), (1, "Intro. " + ITEM)]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, ITEM), (7, ITEM), (8, None), (9, "the"), (None, "")], "item_id long, text string")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    benchmark.write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = [tuple(r)[:3] for r in contaminated_documents(spark, scratch_dir).collect()]
    assert sorted(found, key=str) == sorted([(1, 7, 0), (1, 7, 0), (2, 7, 1), (None, 7, 0), (1, 9, 0), (1, 9, 0), (2, 9, 0), (None, 9, 0)], key=str)
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5]
    assert drop_contaminated(documents, benchmark.limit(0)).count() == 7


def test_short_items_are_found_unchanged_and_as_whole_words():
    search = ItemSearch([(1, "who wrote emma"), (2, "art")])
    assert search.find("who wrote emma") == [(1, 0, 0)]
    assert search.find("quiz who wrote emma jane austen") == [(1, 0, 5)]
    assert search.find("who wrote emmas part who wrot emma") == []
    assert search.find("start party art") == [(2, 0, 12)]
