"""Run a job: `python -m rivalgauge JOB INPUTS [options]`."""

from rivalgauge.cli import main

if __name__ == "__main__":
    main()
