"""Command-line entry point for the corpus jobs: ``python -m revisit.llm JOB``."""

from revisit.cli import main
from revisit.llm import queries
from revisit.llm.archives import convert_arc

JOBS = {
    job.__name__: job
    for job in (
        convert_arc,
        queries.contamination_report,
        queries.near_duplicate_groups,
        queries.repeated_line_report,
        queries.repeated_passage_report,
        queries.shard_plan,
        queries.similar_embedding_groups,
        queries.token_lengths,
        queries.token_round_trip,
        queries.toxicity_scores,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
