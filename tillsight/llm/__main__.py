"""The command line for the corpus jobs, `python -m tillsight.llm`."""

from tillsight.cli import main
from tillsight.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.document_languages,
    jobs.document_quality,
    jobs.duplicate_groups,
    jobs.secret_report,
    jobs.source_mixture,
    jobs.packed_documents,
    jobs.token_file_counts,
    jobs.exact_neighbors,
    jobs.approximate_neighbors,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
