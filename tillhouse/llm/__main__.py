"""CLI entry point for the corpus jobs: ``python -m tillhouse.llm JOB SOURCE_DIR``."""

import sys

from tillhouse.cli import main
from tillhouse.llm.embedding_dedup import near_duplicate_embeddings
from tillhouse.llm.line_dedup import deduplicated_lines
from tillhouse.llm.mixing import source_mix
from tillhouse.llm.near_dedup import near_duplicates
from tillhouse.llm.packing import packed_pieces
from tillhouse.llm.passage_dedup import deduplicated_passages
from tillhouse.llm.quality import document_quality
from tillhouse.llm.token_counts import token_counts
from tillhouse.llm.token_shards import packed_token_shards
from tillhouse.llm.toxicity import toxicity_scores

JOBS = (
    document_quality,
    toxicity_scores,
    deduplicated_lines,
    deduplicated_passages,
    near_duplicates,
    near_duplicate_embeddings,
    token_counts,
    source_mix,
    packed_pieces,
    packed_token_shards,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
