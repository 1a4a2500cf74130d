"""Prepare a text corpus for language-model training."""

from tablewarden.cli import build_job_parser, main
from tablewarden.jobs import discover_jobs
from tablewarden.llm import jobs

if __name__ == "__main__":
    raise SystemExit(
        main(
            parser=build_job_parser(
                "python -m tablewarden.llm", __doc__, discover_jobs(jobs)
            )
        )
    )
