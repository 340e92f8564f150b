"""`python -m rivalgauge.llm`: the command line of the corpus jobs."""

from rivalgauge.cli import main
from rivalgauge.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
