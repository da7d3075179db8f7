"""CLI entry point for the corpus jobs: ``python -m statloom.llm``."""

from statloom.cli import main
from statloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
