from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import make_text_batch
from tillhouse.llm.arrays import merge_spans
from tillhouse.llm.batches import rebatch_by_group
from tillhouse.llm.texts import Texts
from tillhouse.llm.workspace import workspace


@given(st.lists(st.none() | st.text("ab\0é \n\v ", max_size=40)))
def test_words_split_on_whitespace_and_text_boundaries_without_hash_collisions(texts):
    words = make_text_batch(texts).words()
    actual = words.texts.slices(words.starts, words.ends)
    expected = [(text or "").encode().split() for text in texts]
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == expected
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_texts_respect_arrow_slice_bounds():
    assert list(Texts.of(pa.array(["ab", "cde", None, "f"])[1:3])) == [b"cde", b""]


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    doc_indices, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_spans(doc_indices, starts, starts + lengths)))
    covered = {
        (doc_idx, start + n) for doc_idx, start, length in spans for n in range(length)
    }
    assert [(doc_idx, n) for doc_idx, *span in merged for n in range(*span)] == sorted(
        covered
    )
    assert not any((doc_idx, end) in covered for doc_idx, _, end in merged)


@given(st.lists(st.integers(0, 6), min_size=1), st.integers(1, 5))
def test_groups_are_never_split_between_batches(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(iter(batches), "key")
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert all(prev[-1] < curr[0] for prev, curr in pairwise(rebatched))


def test_workspace_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with workspace(spark) as materialize:
        (uri,) = materialize(spark.range(5, numPartitions=1)).inputFiles()
        path = Path.from_uri(uri)
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()
