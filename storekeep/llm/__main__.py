"""Run a corpus job from the command line."""

from storekeep.cli import main
from storekeep.llm import jobs
from storekeep.plans.registry import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
