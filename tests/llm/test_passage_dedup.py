from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_text_batch,
    documents,
    replace_random_words,
    generate_text,
    get_reference_rows,
)
from tillhouse.llm.passage_dedup import (
    deduplicated_passages,
    remove_repeated_passages,
    find_repeat_occurrences,
)
from tillhouse.llm.suffix_array import find_anchored_sections, find_maximal_repeats

TEXTS = st.lists(st.text("ab\0", max_size=24).map(str.encode), max_size=5)

PASSAGE = generate_text("passage", 60)

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(6, 20) + PASSAGE),
    *[(7, generate_text(7, 50))] * 2,
    (7, generate_text("other text, same id", 50)),
    (8, "é" + "0123456789abcdefg" * 300),
    (9, "<" + "x" * 200 + ">"),
    (10, "<" + "y" * 201 + ">"),
    (11, "ä" + generate_text("cut characters", 40) + "."),
    (12, "Ĥ" + generate_text("cut characters", 40) + "!"),
    (
        13,
        generate_text(13, 30_000)
        + PASSAGE
        + generate_text(14, 5000)
        + generate_text(13, 700),
    ),
    *(
        (i, replace_random_words(generate_text("copy", 120), i, 2))
        for i in range(20, 50)
    ),
    *(
        (i, f"{generate_text(i, 9)} {PASSAGE} {generate_text(-i, 30)}")
        for i in range(50, 80)
    ),
]


def find_substring_positions(texts, lengths):
    positions = defaultdict(list)
    for doc_idx, text in enumerate(texts):
        for length in lengths:
            for start in range(len(text) - length + 1):
                positions[text[start : start + length]].append((doc_idx, start))
    return positions


def reference_passage_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    removal_masks = [np.zeros(len(text), bool) for text in texts]
    for positions in find_substring_positions(texts, [length]).values():
        for doc_idx, start in positions if len(positions) > 1 else ():
            removal_masks[doc_idx][start : start + length] = True
    for (doc_id, _), text, mask in zip(rows, texts, removal_masks):
        n_spans = sum(is_removed for is_removed, _ in groupby(mask.tolist()))
        yield doc_id, len(text), mask.sum(), n_spans, np.frombuffer(text, "u1")[
            ~mask
        ].tobytes()


@given(TEXTS, st.integers(1, 6))
def test_sections_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_length
):
    batch = make_text_batch(texts)
    windows = []
    anchors = {}
    for start, end, anchor in zip(*find_anchored_sections(batch, 6, anchor_length)):
        assert end - start <= 12 - anchor_length
        for offset in range(start, end - 5):
            windows.append(offset)
            assert anchors.setdefault(batch.data[offset : offset + 6], anchor) == anchor
    assert windows == [
        n for a, b in zip(batch.bounds, batch.bounds[1:]) for n in range(a, b - 5)
    ]


@given(TEXTS)
def test_maximal_repeats_and_occurrences_match_brute_force(texts):
    def is_diverse(neighbours):
        return b"" in neighbours or len(neighbours) > 1

    batch = make_text_batch(texts)
    expected = [
        (len(substring), sorted(batch.bounds[i] + start for i, start in positions))
        for substring, positions in find_substring_positions(
            texts, range(3, 25)
        ).items()
        if len(positions) > 1
        and is_diverse({texts[i][:start][-1:] for i, start in positions})
        and is_diverse(
            {texts[i][start + len(substring) :][:1] for i, start in positions}
        )
    ]
    suffixes, repeats = find_maximal_repeats(batch, np.zeros(len(texts), bool), 3)
    actual = [(length, sorted(suffixes[first:end])) for length, first, end in repeats]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("sections_per_anchor", [10_000, 3])
def test_passage_removal_matches_reference(spark, sections_per_anchor):
    rows = remove_repeated_passages(
        documents(spark, ROWS), 200, sections_per_anchor
    ).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            len(row.removed_spans),
            bytes(row.kept_bytes),
        )
        for row in rows
    ) == Counter(reference_passage_dedup(ROWS, 200))
    texts = {row.doc_id: row.text for row in rows}
    assert (texts[0], texts[1], texts[9], texts[10]) == (None, "", dict(ROWS)[9], "<>")
    assert texts[11] == "\N{REPLACEMENT CHARACTER}."
    assert_extra_columns_preserved(rows[0], "n_bytes")


def test_repeat_group_lists_all_occurrences_of_its_substring(spark, cluster_like):
    texts = [
        replace_random_words(generate_text("copy", 40), seed, 2).encode()
        for seed in (*range(12), 0)
    ]
    groups = defaultdict(list)
    rows = [(i, text.decode()) for i, text in enumerate(texts)]
    for row in find_repeat_occurrences(documents(spark, rows), 40).collect():
        groups[row.repeat_id, row.length].append((row.doc_id, row.start))
    positions = find_substring_positions(texts, range(40, 80))
    covered = set()
    for (_, length), matches in groups.items():
        doc_id, start = matches[0]
        assert (
            sorted(matches) == positions[texts[doc_id][start : start + length]]
            and len(matches) > 1
        )
        covered |= {
            texts[doc_id][n : n + 40] for n in range(start, start + length - 39)
        }
    assert covered == {
        text
        for text, matches in positions.items()
        if len(text) == 40 and len(matches) > 1
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    expected = get_reference_rows(source_dir, "deduplicated_passages")
    assert sorted(collect_tuples(deduplicated_passages(spark, source_dir))) == sorted(
        expected
    )
