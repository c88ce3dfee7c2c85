"""Run one of the corpus jobs from the command line."""

from millrace.cli import main
from millrace.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
