"""Command-line interface: ``python -m perfdelta.llm JOB --source FOLDER``."""

from perfdelta.cli import main, build_jobs_parser
from perfdelta.llm import jobs

PARSER = build_jobs_parser(
    {name: getattr(jobs, name) for name in jobs.__all__},
    "perfdelta.llm",
    "Training-data preparation on Spark.",
)

if __name__ == "__main__":
    main(parser=PARSER)
