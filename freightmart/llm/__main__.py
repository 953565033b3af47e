"""Run a corpus job from the command line: `python -m freightmart.llm JOB SOURCE [options]`."""

from freightmart.cli import collect_jobs, main
from freightmart.llm import jobs

if __name__ == "__main__":
    main(jobs=collect_jobs(jobs))
