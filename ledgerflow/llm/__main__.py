"""Run a corpus job: ``python -m ledgerflow.llm JOB --data FOLDER [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from ledgerflow.llm.queries import JOBS
from ledgerflow.runtime import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="ledgerflow.llm", formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {job.__doc__}" for name, job in jobs_by_name.items()
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="job")
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet, labels.parquet and so on",
    )
    parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    options = parser.parse_args(argv)

    result_df = jobs_by_name[options.job](get_or_create_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
