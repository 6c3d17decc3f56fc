"""Command-line entry point that runs a corpus job and writes its result as Parquet."""

import argparse
import inspect

from dealcast.llm import jobs
from dealcast.session import create_session


def main() -> None:
    functions = inspect.getmembers(
        jobs, lambda member: getattr(member, "__module__", None) == jobs.__name__
    )
    jobs_by_name = {
        name: job
        for name, job in functions
        if "data_dir" in inspect.signature(job).parameters
    }
    job_help = "\n".join(
        f"{name}: {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "dealcast.llm", epilog=job_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    jobs_by_name[args.job](create_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
