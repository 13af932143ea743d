"""CLI entry point for the corpus jobs: ``python -m matchlake.llm JOB DATA``."""

from matchlake.cli import main
from matchlake.llm import queries

_JOB_FUNCTIONS = [
    queries.secret_report,
    queries.repeated_passages,
    queries.quality_scores,
    queries.near_duplicate_classes,
    queries.document_shards,
    queries.nearest_embeddings,
    queries.url_verdicts,
    queries.packed_sequences,
    queries.toxicity_scores,
    queries.contamination_report,
]
JOBS = {job.__name__: job for job in _JOB_FUNCTIONS}

if __name__ == "__main__":
    main(offered=JOBS)
