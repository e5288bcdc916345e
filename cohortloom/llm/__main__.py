"""Command-line interface: `python -m cohortloom.llm JOB --data FOLDER --save FOLDER`."""

import argparse
from collections.abc import Sequence

from cohortloom.llm.jobs import JOBS
from cohortloom.session import build_session
from cohortloom.sources.files import save_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the selected corpus job and save its result."""
    parser = argparse.ArgumentParser(
        prog="cohortloom.llm", description="Corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.add_argument("--data", required=True, help="folder of the corpus")
        subparser.add_argument(
            "--save", required=True, help="folder for the result, as Parquet"
        )
    subparsers.choices["main_texts"].add_argument(
        "--model-file", help="where the model is kept"
    )
    options = vars(parser.parse_args(argv))
    job, input_dir, output_dir = (options.pop(name) for name in ("job", "data", "save"))
    save_table(
        JOBS[job](build_session(f"cohortloom {job}"), input_dir, **options), output_dir
    )


if __name__ == "__main__":
    main()
