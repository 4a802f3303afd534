"""Run a built-in corpus job: ``python -m tablewright.llm JOB DATA_DIR``."""

from tablewright.__main__ import main
from tablewright.jobs import discover_jobs
from tablewright.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
