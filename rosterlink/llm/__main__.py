"""Run a corpus job from the command line: ``python -m rosterlink.llm JOB DATA``."""

from rosterlink.cli import main
from rosterlink.llm import queries

JOBS = (
    queries.html_extraction,
    queries.language_id,
    queries.toxicity,
    queries.simhash_near_dedup,
    queries.jaccard_groups,
    queries.substring_dedup,
    queries.benchmark_decontamination,
    queries.token_counts,
    queries.fill_in_middle,
    queries.retrieval_packing,
    queries.top_k_search,
    queries.hard_negatives,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
