"""Small test corpora. All words and texts are synthetic."""

import os
import random
import re
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.cross_checks import load_cross_check_sql
from tillhouse.llm.texts import Texts

SYLLABLES = "ba do fi gu ka lem mir nös pé qua ri sol tu ve wi zan".split()

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row id_key text_key lines covered cleaned spans kept score size copies target rate draw "
    "node high low links leader circles x n_tokens n_bytes length rank verdict sizes"
).split() + ["a.b", "Source_Size"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\n\n\n\r\n",
    "one",
    "It's  2024,\tisn't it?\n\n\n'Sure' -- x_y@z.example <|endoftext|>  <|endoftext|>'s ",
    "no break em　wide\u0085next   é ≮ ΣΑΣ İ 漢字 かな 🙂🙂 \x00\x1c end\n",
]


def generate_text(seed, n_words):
    """Generate ``n_words`` random words; texts from different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_text_batch(texts):
    return Texts.of(pa.array(texts, pa.binary()))


def documents(spark, rows, extra_columns=CONFLICTING_COLUMNS):
    """Build a DataFrame from ``(doc_id, text[, source[, lang]])``; each extra column holds its name."""
    full_rows = [(*row, *("web", "en")[len(row) - 2 :]) for row in rows]
    columns = {
        "doc_id": pa.array([row[0] for row in full_rows], pa.int64()),
        "text": pa.array([row[1] for row in full_rows], pa.string()),
        "lang": pa.array([row[3] for row in full_rows], pa.string()),
        "source": pa.array([row[2] for row in full_rows], pa.string()),
        "n_chars": pa.array([len(row[1] or "") for row in full_rows], pa.int64()),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in extra_columns
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def assert_extra_columns_preserved(row, *output_columns):
    """Assert that the extra columns are unchanged, except for the operator's output columns."""
    assert all(
        row[name] == name for name in CONFLICTING_COLUMNS if name not in output_columns
    )


@cache
def library(tokenizer):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], tokenizer)))


def reference_token_ids(tokenizer, text):
    return library(tokenizer).encode(text or "", add_special_tokens=False).ids


def get_reference_rows(source_dir, job_name):
    """Run a job's reference SQL in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
            )
        return connection.sql(load_cross_check_sql(job_name)).fetchall()


def reference_components(n_nodes, edges):
    """Label each node in ``range(n_nodes)`` with the lowest id in its connected component."""
    labels = list(range(n_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
