"""Command-line entry point for running a built-in job: ``python -m tablewright JOB DATA_DIR``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from tablewright.jobs import Job, all_jobs
from tablewright.plans.workspace import CHECKPOINT_SETTING, STATE_SETTING
from tablewright.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or all_jobs()
    job_help = [
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(jobs.items())
    ]
    parser = argparse.ArgumentParser(
        prog="tablewright",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds the Parquet tables"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    parser.add_argument(
        "--shared-folder",
        help=f"where jobs store their tables and models; sets {CHECKPOINT_SETTING}",
    )
    parser.add_argument(
        "--state-folder",
        help="where streams resume from; by default 'state' in the shared folder",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    state_dir = (
        args.state_folder or args.shared_folder and f"{args.shared_folder}/state"
    )
    dir_settings = {CHECKPOINT_SETTING: args.shared_folder, STATE_SETTING: state_dir}
    spark = build_session(
        settings={key: path for key, path in dir_settings.items() if path}
    )
    result_df = jobs[args.job](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
